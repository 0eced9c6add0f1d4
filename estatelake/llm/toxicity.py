"""Toxicity scores of whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.text_model import fit, score
from estatelake.tables import load, table_path


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of each document, learnt from labels (doc_id, toxic).

    One label in five, by the checksum of its doc_id, is held out of training, so
    that accuracy can be measured there.  Only the text decides a score; an empty
    or null text gets the model's bias.  Without any label all scores are 0.5.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, labels.where(~held_out), ["toxic"])
    return score(docs, model).select("doc_id", held_out.alias("held_out"), F.col("scores")[0].alias("score"),
                                     (F.col("scores")[0] >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_scores(load(spark, tables_dir, "documents"), spark.read.parquet(table_path(tables_dir, "labels")))
