"""A metric layer: a source, named dimensions and named measures, queried at any grain.

A view is declared once (in Python or YAML).  ``query`` groups the source by
any subset of the dimensions and evaluates the requested measures as
aggregates over the *source rows* of each group, so ratio and mean measures
are right at every grain (they are never re-aggregated from a finer grain).

Three measure kinds are supported:

* a plain aggregate expression, e.g. ``SUM(settled_price)``;
* a filtered aggregate, the expression evaluated only over rows passing its
  own predicate (``agg(x) FILTER (WHERE p)``);
* a composed measure, an expression over other measures' names evaluated
  after aggregation (a ratio of sums, for instance).

Sources may declare *optional joins*: columns that are only added (by a
join) when a requested dimension, measure or filter refers to them, so a
query that does not need, say, the hazard class never pays for the
geo-enrichment join.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables by name: rows, or a function that builds them for a set of column names.
Tables = Mapping[str, DataFrame | Callable[[set[str]], DataFrame]]


@dataclass(frozen=True)
class Measure:
    name: str
    expr: str
    filter: str | None = None     # SQL predicate for a filtered measure
    default: str | None = None    # value when no row passes (e.g. "0")
    cast: str | None = None       # output type

    def column(self) -> Column:
        e = self.expr if self.filter is None else f"{self.expr} FILTER (WHERE {self.filter})"
        c = F.expr(e)
        if self.default is not None:
            c = F.coalesce(c, F.expr(self.default))
        if self.cast:
            c = c.cast(self.cast)
        return c.alias(self.name)


@dataclass(frozen=True)
class ComposedMeasure:
    name: str
    expr: str                     # SQL over other measures' names
    uses: tuple[str, ...]
    cast: str | None = None

    def column(self) -> Column:
        c = F.expr(self.expr)
        if self.cast:
            c = c.cast(self.cast)
        return c.alias(self.name)


@dataclass
class MetricView:
    name: str
    source: Callable[[], DataFrame]
    dimensions: dict[str, str]
    measures: list[Measure | ComposedMeasure]
    optional_joins: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)

    def measure(self, name: str) -> Measure | ComposedMeasure:
        for m in self.measures:
            if m.name == name:
                return m
        raise KeyError(f"view {self.name} has no measure {name!r}")

    @property
    def measure_names(self) -> list[str]:
        return [m.name for m in self.measures]

    def _needed_optional(self, texts: list[str]) -> list[str]:
        words = set()
        for t in texts:
            words.update(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", t))
        return [c for c in self.optional_joins if c in words]

    def query(self, dimensions: list[str] | tuple[str, ...] = (),
              measures: list[str] | None = None,
              where: str | None = None,
              order_by: list[str | Column] | None = None) -> DataFrame:
        """Evaluate ``measures`` grouped by ``dimensions``; no dimensions gives one row."""
        for d in dimensions:
            if d not in self.dimensions:
                raise KeyError(f"view {self.name} has no dimension {d!r}")
        wanted = [self.measure(m) for m in (measures or self.measure_names)]
        base: list[Measure] = []
        for m in wanted:
            if isinstance(m, ComposedMeasure):
                for u in m.uses:
                    b = self.measure(u)
                    if b not in base:
                        base.append(b)
            elif m not in base:
                base.append(m)
        texts = [self.dimensions[d] for d in dimensions] + [m.expr for m in base]
        texts += [m.filter for m in base if m.filter] + ([where] if where else [])
        src = self.source()
        applied = []
        for col in self._needed_optional(texts):
            join = self.optional_joins[col]
            if not any(join is a for a in applied):  # one join may supply several columns
                src = join(src)
                applied.append(join)
        if where:
            src = src.filter(F.expr(where))
        dims = [F.expr(self.dimensions[d]).alias(d) for d in dimensions]
        grouped = src.groupBy(*dims) if dims else src.groupBy()
        out = grouped.agg(*[b.column() for b in base])
        out = out.select(*dimensions, *[
            (m.column() if isinstance(m, ComposedMeasure) else F.col(m.name)) for m in wanted
        ])
        if order_by:
            out = out.orderBy(*order_by)
        return out

    @classmethod
    def from_yaml(cls, spark: SparkSession, text: str, tables: Tables, as_of: str | None = None) -> MetricView:
        """Build a view from its definition text alone; ``tables`` are those that the text may name.

        The text is YAML with ``source``, a query or the name of a table; ``dimensions`` of
        ``{name, expr}``; and ``measures`` of ``{name, expr}`` with an optional ``filter``,
        ``default`` or ``cast``, or with ``uses`` for a measure composed of others.  ``joins`` of
        ``{table, using, columns}`` look columns up in a table with one row for each key; a query
        that needs none of the columns does without the join.  See ``run_source`` for ``as_of``.
        """
        spec = yaml.safe_load(text)
        dims = {d["name"]: str(d.get("expr", d["name"])) for d in spec.get("dimensions") or []}
        measures = [
            ComposedMeasure(m["name"], str(m["expr"]), tuple(m["uses"]), m.get("cast")) if m.get("uses") else
            Measure(m["name"], str(m["expr"]), m.get("filter"), None if m.get("default") is None else str(m["default"]), m.get("cast"))
            for m in spec.get("measures") or []]

        def lookup(table: str, using: str, columns: list[str]) -> Callable[[DataFrame], DataFrame]:
            return lambda df: df.join(read_table(tables, table, {using, *columns}).select(using, *columns), using, "left")

        joins = {c: join for j in spec.get("joins") or [] for join in [lookup(**j)] for c in j["columns"]}
        return cls(spec.get("name", "view"), lambda: run_source(spark, spec["source"], tables, as_of), dims, measures, joins)


def read_table(tables: Tables, name: str, columns: set[str]) -> DataFrame:
    """The table ``name``; one given as a function is built for the columns that are asked for."""
    table = tables[name]
    return table if isinstance(table, DataFrame) else table(columns)


def run_source(spark: SparkSession, source: str, tables: Tables, as_of: str | None = None) -> DataFrame:
    """Run a view's source query over ``tables`` by their plain names, without views in the session.

    Only tables that the text names are built.  With ``as_of`` (YYYY-MM-DD), ``current_date``
    in the text means that day, so a view gives the same figures whenever it is read.
    """
    if as_of:
        source = re.sub(r"(?i)\bcurrent_date\b(\s*\(\s*\))?", f"DATE'{dt.date.fromisoformat(as_of)}'", source)
    words = set(re.findall(r"\w+", source))
    used = {name: read_table(tables, name, words) for name in tables if name in words}
    if source.strip() in used:
        return used[source.strip()]
    named = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in used)
    query = source.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {named} SELECT * FROM ({query}\n)" if used else query, **used)
