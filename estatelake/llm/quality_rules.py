"""Quality rules: plain limits, then robust outliers of text statistics.

Each document becomes a short vector of transformed statistics.  Documents of one
language and source form a group.  The group's centre and spread come from the
minimum-covariance-determinant estimate: from a start at the medians, each step
keeps the share of documents nearest to the centre by Mahalanobis distance and
measures mean and covariance again over those.  Documents too far from the centre
are rejected.  Only DataFrame functions run, and every step aggregates before its
shuffle, so one source may hold most documents.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.session import broadcast_if_small, ensure_checkpoint_dir
from estatelake.tables import load

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CORE_SHARE = 0.75
STEPS = 4
# Squared distance that 1 in 10,000 points of a four-dimensional normal exceeds,
# times the factor by which the covariance of the nearest three quarters is too small.
LIMIT = 23.5 * 1.9
# Least standard deviation of each statistic, in the order of `_vector`.
FLOORS = (0.05, 0.05, 0.12, 0.12)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside windows of three words that occur at least twice.

    Each intermediate array is a column of its own, so that it is computed once
    for a text and not again for each element.
    """
    words, ordered = F.col("words"), F.col("ordered")
    windows = F.when(F.size(words) >= 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))
    again = F.filter(ordered, lambda w, i: (F.get(ordered, i - 1)["h"] == w["h"]) | (F.get(ordered, i + 1)["h"] == w["h"]))
    covered = F.array_distinct(F.flatten(F.transform("again", lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    return (rows.withColumn("ordered", F.sort_array(windows)).withColumn("again", again)
            .withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and counts of each whole text.

    n_words; word_chars, code points inside words; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_lines, lines with a word; n_repeat_words, words inside three-word windows
    found at least twice.  All are 0 for a null or empty text.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.regexp_replace(x, SPACE, "") != "")
    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    return (_with_repeated_words(texts.withColumns({"words": _words(F.col("text")), "lines": lines}))
            .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
                    F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
                    F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.size("lines").cast("long").alias("n_lines"),
                    "n_repeat_words"))


def _vector() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [F.log1p(F.col("word_chars") / words), F.log1p(F.col("n_symbols") / words),
            F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.sqrt(F.col("n_repeat_words") / words)]


def _spread(points: DataFrame, keys: list[str], dims: int) -> DataFrame:
    """Each group's mean m0.. and the lower Cholesky factor l00, l10, l11.. of its covariance."""
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in range(dims)]
    products = [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(dims) for j in range(i + 1)]
    out = points.groupBy(*keys).agg(*means, *products)
    for i in range(dims):
        for j in range(i + 1):
            rest = reduce(add, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)], F.lit(0.0))
            own = F.col(f"c{i}{j}") + (FLOORS[i] ** 2 if i == j else 0.0) - rest
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(own, F.lit(1e-9))) if i == j else own / F.col(f"l{j}{j}"))
    return out.drop(*[f"c{i}{j}" for i in range(dims) for j in range(i + 1)])


def _distance(points: DataFrame, groups: DataFrame, keys: list[str], dims: int) -> DataFrame:
    """Add each point's squared Mahalanobis distance from its group's centre."""
    out = points.join(broadcast_if_small(groups), keys)
    for i in range(dims):
        rest = reduce(add, [F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)], F.lit(0.0))
        out = out.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    return out.select(*points.columns, reduce(add, [F.col(f"z{i}") ** 2 for i in range(dims)]).alias("distance"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics of each document, ``base_failed``, ``distance`` and ``kept``.

    A document fails the plain limits with fewer than 50 words, or with over half
    of them in repeated three-word windows.  Among the rest, those whose squared
    distance from the centre of their language and source exceeds LIMIT are not
    kept.  A null language or source is a group of its own; documents that fail
    the limits have a null distance.  Repeated rows are judged one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys, vector = ["lang", "source"], _vector()
    dims = len(vector)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = text_statistics(docs).withColumn("base_failed", failed).checkpoint()
    points = stats.where("not base_failed").select(
        *[F.coalesce(k, F.lit("\0")).alias(k) for k in keys], F.struct("*").alias("row"), *[v.alias(f"x{i}") for i, v in enumerate(vector)])
    middle = points.groupBy(*keys).agg(*[F.percentile_approx(f"x{i}", F.lit(0.5)).alias(f"m{i}") for i in range(dims)])
    groups = middle.checkpoint().select("*", *[F.lit(FLOORS[i] if i == j else 0.0).alias(f"l{i}{j}") for i in range(dims) for j in range(i + 1)])
    for _ in range(STEPS):
        measured = _distance(points, groups, keys, dims)
        core = measured.groupBy(*keys).agg(F.percentile_approx("distance", F.lit(CORE_SHARE)).alias("edge"))
        groups = _spread(measured.join(core, keys).where("distance <= edge"), keys, dims).checkpoint()
    measured = _distance(points, groups, keys, dims).select("row.*", "distance")
    return (stats.where("base_failed").withColumn("distance", F.lit(None).cast("double")).union(measured)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(False))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return quality_verdicts(load(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
