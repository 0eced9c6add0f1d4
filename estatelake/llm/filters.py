"""A bounded bit table that tells which values cannot be in a large set.

Rows that cannot match are dropped before a shuffle; an exact join follows, so the
table changes cost, never results.  Its size follows the number of values up to
``MOST_WORDS`` 64-bit words, whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.words import mix

MOST_WORDS = 1 << 23
PROBES = 3


def _places(values: np.ndarray, words: int, probe: int) -> np.ndarray:
    hashes = mix(values.view(np.uint64))
    return (hashes + np.uint64(probe) * (hashes >> np.uint64(32) | np.uint64(1))) & np.uint64(64 * words - 1)


def bit_table(ids: DataFrame) -> Broadcast:
    """Broadcast the bit table of a stored one-column table of longs; nulls are left out."""
    words = min(MOST_WORDS, 1 << max(10, int(ids.count() // 4).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).drop_null().to_numpy(zero_copy_only=False)
            at = np.unique(np.concatenate([_places(values, words, probe) for probe in range(PROBES)]))
            bits = np.uint64(1) << (at & np.uint64(63))
            word, first = np.unique(at >> np.uint64(6), return_index=True)
            if len(word):
                yield pa.record_batch({"word": word.view(np.int64), "bits": np.bitwise_or.reduceat(bits, first).view(np.int64)})

    rows = ids.mapInArrow(place, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(words, dtype=np.uint64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return ids.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False where a value is certainly not in the set."""
    found = np.ones(len(values), dtype=bool)
    for probe in range(PROBES):
        at = _places(values, len(table), probe)
        found &= (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def rows_that_may_match(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` may be among the stored ``ids``; rows with a null there go."""
    table = bit_table(ids)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(column).is_valid())
            yield batch.filter(pa.array(may_hold(table.value, batch.column(column).to_numpy(zero_copy_only=False))))

    return rows.mapInArrow(keep, rows.schema)


def rows_without(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not among the stored ``ids``; rows with a null there stay.

    Only rows that may be among them take part in a shuffle.
    """
    table = bit_table(ids)
    name = ids.columns[0]

    def part(wanted: bool) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(column)
                found = may_hold(table.value, values.fill_null(0).to_numpy(zero_copy_only=False))
                found &= values.is_valid().to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array(found == wanted))

        return rows.mapInArrow(keep, rows.schema)

    return part(False).union(part(True).join(ids.withColumnRenamed(name, column), column, "left_anti").select(*rows.columns))
