"""Table sinks: persist a layer table as Parquet and hand back a reader over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.session import fresh_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def write_table(df: DataFrame, path: str, force: bool = True, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (overwrite when ``force``, else keep what is there).

    Returns a DataFrame reading the stored table, so downstream work starts
    from the written files instead of re-running the producing plan.
    """
    w = df.write.mode("overwrite" if force else "ignore")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def persist_run_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh folder below the shared work root."""
    return write_table(df, f"{fresh_dir(df.sparkSession, 'tables')}/{name}")


def sink_daily_csv(df: DataFrame, drop_col: str, path: str) -> str:
    """Split rows into one header CSV drop per value of ``drop_col`` (a folder per drop).

    Rows are hash-partitioned on the drop key first, so each drop is written
    by one task as one file; empty strings are written quoted so they stay
    distinct from NULLs when read back.
    """
    from pyspark.sql import functions as F

    safe = F.regexp_replace(F.col(drop_col).cast("string"), "[^0-9A-Za-z_.-]", "_")
    (df.withColumn("drop", safe).repartition("drop").write.partitionBy("drop")
     .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
