"""From raw documents to a training mix: the corpus operators as one pipeline.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage before
kept, and returns a DataFrame that is stored before the next stage reads it.

A document is named by its doc_id: rows without one are left out by the first stage, and of
several rows with the same one only the first by text goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.decontamination import contained_items
from estatelake.llm.filters import rows_without
from estatelake.llm.jaccard_join import near_duplicates
from estatelake.llm.mixing import labelled_domains, mixing_rates
from estatelake.llm.quality_rules import quality_verdicts
from estatelake.llm.suffix_dedup import remove_repeated_strings
from estatelake.session import fresh_dir
from estatelake.tables import load, table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, one row for each doc_id."""
    verdicts = quality_verdicts(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.bool_or("kept").alias("kept")).checkpoint()
    if not verdicts.where("n > 1").isEmpty():
        first = F.min(F.struct(COLUMNS[1:])).alias("first")
        return keep_good(spark, docs.groupBy("doc_id").agg(first).select("doc_id", "first.*"), tables_dir)
    return docs.select(COLUMNS).join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").checkpoint()
    return rows_without(docs.select(COLUMNS), "doc_id", copies)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without strings of 100 bytes that came before; a document that loses all its words goes.

    A character that a cut parts goes as well.
    """
    docs = docs.select(COLUMNS)
    whole = F.udf(lambda data: bytes(data).decode("utf-8", "ignore"), "string", useArrow=True)
    cut = remove_repeated_strings(docs).select("doc_id", whole("kept").alias("text")).checkpoint()
    changed = (docs.select("doc_id", "lang", "source").join(cut, "doc_id").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
               .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))
    return rows_without(docs, "doc_id", cut.select("doc_id")).union(changed)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = contained_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark"))).select("doc_id").distinct().checkpoint()
    return rows_without(docs.select(COLUMNS), "doc_id", leaks)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the rate at which to sample them; those with rate 0 go."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    rates = mixing_rates(docs, labelled_domains(labels)).where("rate > 0").select("doc_id", "rate")
    return docs.select(COLUMNS).join(rates, "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stored in the session's shared folder."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        out = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
