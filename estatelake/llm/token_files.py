"""Documents of flat token files without an index.

A file holds token identifiers of fixed width, little-endian, with a separator after each
document.  Blocks of every file are read in parallel and searched for separators in one
vectorised pass.  A prefix scan over one small row for each block then tells where the
document that runs into a block began, and how many documents ended before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.session import ensure_checkpoint_dir

BLOCK_BYTES = 8 << 20


def scan_documents(spark: SparkSession, path: str, separator: int, width: int = 2,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, doc_no, start, n_tokens) of every document in the files below ``path``.

    ``start`` counts tokens from the file's begin, ``doc_no`` documents from 0.  Two
    separators in a row hold an empty document.  Tokens after the last separator are a
    document as well; an empty file has none.  Bytes that fill no token raise an error.
    """
    ensure_checkpoint_dir(spark)
    step = max(1, block_bytes // width) * width
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select(F.col("path").alias("file"), "length")
    blocks = (files.where("length > 0").select("file", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step))).alias("offset"))
              .repartition("file", "offset"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['file']}: {row['length']} bytes are no whole tokens of {width} bytes")
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", row["file"]))
                with store.open_input_file(name) as source:
                    data = source.read_at(min(step, row["length"] - row["offset"]), row["offset"])
                tokens = np.frombuffer(data, dtype=f"<u{width}")
                ends = np.flatnonzero(tokens == separator) + row["offset"] // width
                if row["offset"] + len(data) == row["length"] and tokens[-1] != separator:
                    ends = np.append(ends, row["length"] // width)
                yield pa.record_batch({"file": [row["file"]], "offset": [row["offset"]], "ends": pa.array([ends], pa.list_(pa.int64()))})

    found = blocks.mapInArrow(search, "file string, offset long, ends array<long>").where("size(ends) > 0").checkpoint()
    before = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    carried = (found.select("file", "offset", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last"))
               .select("file", "offset", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs_before"),
                       F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_end")))
    starts = F.concat(F.array("last_end"), "ends")
    return (found.join(carried, ["file", "offset"]).select("file", "docs_before", starts.alias("starts"), F.posexplode("ends").alias("i", "end"))
            .select("file", (F.col("docs_before") + F.col("i")).alias("doc_no"), (F.get("starts", F.col("i")) + 1).alias("start"),
                    (F.col("end") - F.get("starts", F.col("i")) - 1).alias("n_tokens")))
