"""Sampling rates that bring a corpus to target shares of its domains.

Documents belong to domains softly: a text model, learnt from a labelled table, gives
each document a probability for every domain.  Projected gradient steps then look for
nonnegative rates, as near to 1 as possible, with which the expected tokens of each
domain meet their targets in the least-squares sense.  A step needs a few sums over all
documents; rates follow from the steps taken, so no step stores a row for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.text_model import fit, score
from estatelake.session import ensure_checkpoint_dir
from estatelake.tables import load, table_path

# Shares of tokens after sampling.
TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
MAX_STEPS = 12
TOLERANCE = 1e-4


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, else poor if its quality is 0, else good."""
    return labels.dropna(subset=["toxic", "quality"]).select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").otherwise("good").alias("domain"))


def _rates(shares: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    rates = np.ones(len(shares))
    for step in steps:
        rates = np.maximum(0, rates - shares @ step)
    return rates


def _shares(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("domains").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def mixing_rates(docs: DataFrame, domains: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """(doc_id, n_words, domains, rate) of each document.

    ``domains`` has (doc_id, domain) of some documents; the result's ``domains``
    are probabilities in the order of ``targets``.  A rate of 2 means two copies, 0
    none.  Targets that no rates reach are met as closely as possible.  Documents
    without words count for nothing and get a rate like others of their domains.
    """
    targets = targets or TARGETS
    ensure_checkpoint_dir(docs.sparkSession)
    names, width = list(targets), len(targets)
    flags = domains.select("doc_id", *[(F.col("domain") == n).cast("int").alias(f"is_{i}") for i, n in enumerate(names)])
    scored = score(docs, fit(docs, flags, [f"is_{i}" for i in range(width)]))
    total = F.aggregate("scores", F.lit(1e-12).cast("double"), lambda s, x: s + x)
    scored = scored.withColumn("total", total).select(
        "doc_id", "n_words", F.transform("scores", lambda x: x / F.col("total")).alias("domains")).checkpoint()
    want = np.array([targets[n] for n in names]) / sum(targets.values())
    steps: list[np.ndarray] = []

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((width + 1, width))
        tokens = 0
        for batch in batches:
            shares, n = _shares(batch, width), batch.column("n_words").to_numpy()
            rates = _rates(shares, steps)
            found[0] += (rates * n) @ shares
            found[1:] += (shares * (n * (rates > 0))[:, None]).T @ shares
            tokens += int(n.sum())
        values = np.append(found.ravel(), tokens)
        yield pa.record_batch({"at": np.arange(len(values)), "value": values})

    for _ in range(MAX_STEPS):
        rows = scored.select("n_words", "domains").mapInArrow(sums, "at long, value double").groupBy("at").agg(F.sum("value")).collect()
        values = np.array([v for _, v in sorted(rows)])
        if not len(values) or not values[-1]:
            break
        found = values[:-1].reshape(width + 1, width) / values[-1]
        miss = found[0] - want
        if np.abs(miss).max() < TOLERANCE:
            break
        # Scaling the gradient by the domains' own products makes steps as long as they may be.
        steps.append(np.linalg.solve(found[1:] + 1e-6 * np.eye(width), miss))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("rate", pa.array(_rates(_shares(batch, width), steps)))

    return scored.mapInArrow(rate, "doc_id long, n_words long, domains array<double>, rate double")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling rate of every document."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return mixing_rates(load(spark, tables_dir, "documents"), labelled_domains(labels))
