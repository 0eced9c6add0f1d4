"""Data-quality rules: drop, fail, count, duplicate and key audits.

A rule is a named SQL predicate.  A row violates a rule when the predicate is
false *or NULL*, so a missing value never slips through a comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str  # Spark SQL boolean expression over the row's columns

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def violated(self) -> Column:
        return ~self.passes()


class ExpectationFailed(RuntimeError):
    """Raised when a hard rule is broken; the message names the rule."""


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep only rows passing every rule."""
    if not rules:
        return df
    return df.filter(reduce(lambda a, b: a & b, [r.passes() for r in rules]))


def violation_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row: n_rows plus one ``count_if`` column per rule (a single pass)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(r.violated()).alias(r.name) for r in rules],
    )


def expectation_metrics(df: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    """Violations per rule as rows (table_name, rule, n_rows, n_violations)."""
    wide = violation_counts(df, rules)
    return wide.unpivot(
        ids=["n_rows"], values=[r.name for r in rules],
        variableColumnName="rule", valueColumnName="n_violations",
    ).select(
        F.lit(table_name).alias("table_name"), "rule",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_violations").cast("bigint").alias("n_violations"),
    )


def expect_or_fail(df: DataFrame, rules: list[Rule], unique_key: list[str] | None = None) -> DataFrame:
    """Check every rule before anything is written; raise on the first broken one.

    The check is one aggregate pass (plus one keyed count when a unique key
    is declared).  Nothing downstream runs if it fails, so no table is
    replaced by a partial result.
    """
    counts = violation_counts(df, rules).first() if rules else None
    for r in rules:
        if counts[r.name]:
            raise ExpectationFailed(f"rule {r.name} violated by {counts[r.name]} row(s)")
    if unique_key:
        dup = (df.groupBy(*unique_key).count().filter(F.col("count") > 1).limit(1).count())
        if dup:
            raise ExpectationFailed(f"rule unique_{'_'.join(unique_key)} violated: repeated key")
    return df


def packed_row(order: list[str], columns: list[str]) -> Column:
    """A row as a struct that compares by ``order``, then by the other columns in turn, nulls last."""
    names = [*order, *[c for c in columns if c not in order]]
    return F.struct(*[x for c in names for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])


def unpacked_row(packed: str, columns: list[str]) -> list[Column]:
    return [F.col(f"{packed}.{c}").alias(c) for c in columns]


def one_per_key(df: DataFrame, keys: list[str], order: list[str], largest: bool) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is largest (or smallest).

    Expressed as a grouped max/min over a struct, so Spark aggregates
    partially before the shuffle: a key holding a large share of the rows is
    reduced map-side instead of landing whole in one task.  Ties on the
    order columns go to the larger (or smaller) value of each remaining column
    in turn; a null loses against any value.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*order, *[c for c in rest if c not in order])) if largest else F.min(packed_row(order, rest))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *unpacked_row("_best", rest)).select(*df.columns)


def detect_duplicates(df: DataFrame, keys: list[str], order: list[str], tag: str) -> DataFrame:
    """Rows whose key occurs twice or more, with n_rows and the one survivor flagged.

    ``tag`` is a column that tells physical rows apart (for a file scan, the
    file and row position), so exactly one of several exact copies survives.
    The survivor is found by a grouped max, so hot keys aggregate map-side.
    """
    best = (
        df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max(F.struct(*[F.col(c) for c in order], F.col(tag))).alias("_best"),
        )
        .filter(F.col("n_rows") >= 2)
        .select(*keys, "n_rows", F.col(f"_best.{tag}").alias("_best_tag"))
    )
    return (
        df.join(best, keys, "inner")
        .withColumn("is_survivor", F.col(tag) == F.col("_best_tag"))
        .drop("_best_tag", tag)
    )


def check_primary_key(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Audit one key: n_rows, rows with a NULL key column, repeated complete keys."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    totals = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(any_null).alias("n_null_keys"),
    )
    dups = (
        df.filter(~any_null).groupBy(*keys).count().filter(F.col("count") >= 2)
        .agg(F.count(F.lit(1)).alias("n_duplicate_keys"),
             F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows_in_duplicates"))
    )
    return totals.crossJoin(dups).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.col("n_rows").cast("bigint"), F.col("n_null_keys").cast("bigint"),
        F.col("n_duplicate_keys").cast("bigint"), F.col("n_rows_in_duplicates").cast("bigint"),
    )


def check_foreign_key(child: DataFrame, child_table: str, child_column: str,
                      parent: DataFrame, parent_table: str, parent_column: str) -> DataFrame:
    """Orphan audit of child.child_column -> parent.parent_column (an anti join)."""
    c = child.select(F.col(child_column).alias("_v"))
    totals = c.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_v").isNull()).alias("n_null"))
    parent_keys = parent.select(F.col(parent_column).alias("_v")).filter(F.col("_v").isNotNull())
    orphans = (
        c.filter(F.col("_v").isNotNull()).join(parent_keys, "_v", "left_anti")
        .agg(F.count(F.lit(1)).alias("n_orphan_rows"), F.count_distinct("_v").alias("n_orphan_values"))
    )
    return totals.crossJoin(orphans).select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"), F.lit(parent_column).alias("parent_column"),
        F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
        F.col("n_orphan_rows").cast("bigint"), F.col("n_orphan_values").cast("bigint"),
    )
