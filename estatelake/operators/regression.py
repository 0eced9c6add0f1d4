"""Least squares over a table of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A column whose part that earlier columns do not explain is smaller than this share of it depends on them.
DEPENDENT = 1e-9
# Triangles that come to the driver, each with as many rows and columns as there are terms.
TRIANGLES = 32


def _triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition as one triangle with the same products of columns (QR factor)."""
    found = None
    for batch in batches:
        if batch.num_rows:
            rows = np.stack(batch["row"].to_numpy(zero_copy_only=False))
            found = np.linalg.qr(rows if found is None else np.concatenate([found, rows]), mode="r")
    if found is not None:
        yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.float64()))], ["row"])


def fit_terms(rows: DataFrame, terms: list[str]) -> list[tuple[str, float | None, float | None, int]]:
    """(term, coefficient, standard error, rows used) of the least squares fit of column ``y`` to the array ``x``.

    A term that is a linear combination of earlier ones is not fitted and has nulls.  Each
    partition is reduced to a triangle, and triangles are reduced again, so what is collected
    depends on the number of terms only.
    """
    rows = rows.select(F.concat("x", F.array("y")).alias("row")).checkpoint()
    n = rows.count()
    small = rows.mapInArrow(_triangles, "row array<double>").repartition(TRIANGLES).mapInArrow(_triangles, "row array<double>").collect()
    if not n:
        return [(t, None, None, 0) for t in terms]
    table = np.array([r.row for r in small])
    x, y = table[:, :-1], table[:, -1]
    fitted: list[int] = []
    basis = np.zeros((len(x), 0))
    for i, column in enumerate(x.T):
        rest = column - basis @ (basis.T @ column)
        rest -= basis @ (basis.T @ rest)
        if np.linalg.norm(rest) > DEPENDENT * np.linalg.norm(column):
            fitted.append(i)
            basis = np.column_stack([basis, rest / np.linalg.norm(rest)])
    triangle = basis.T @ x[:, fitted]
    coefficients = np.linalg.solve(triangle, basis.T @ y)
    free = n - len(fitted)
    errors = [None] * len(fitted)
    if free > 0:
        left = y - x[:, fitted] @ coefficients
        errors = (np.sqrt(left @ left / free) * np.linalg.norm(np.linalg.inv(triangle), axis=1)).tolist()
    found = dict(zip(fitted, zip(coefficients.tolist(), errors)))
    return [(t, *found.get(i, (None, None)), n) for i, t in enumerate(terms)]


def price_factors(sales: DataFrame) -> DataFrame:
    """How much each property of a sale moves the logarithm of its price, other things being equal.

    ``sales`` has ``settled_price``, ``floor_area``, ``built_year``, ``contract_date``,
    ``landprice_estimate``, ``station_distance_m``, ``property_type``, ``hazard_type`` and
    ``zoning_name``.  Hazards compare with none, zones with no zone.  Sales with a null in any
    of them but the zone, or without a logarithm, do not count.
    """
    log = lambda c: F.when(c > 0, F.log(c))
    numbers = {
        "intercept": F.lit(1.0), "ln_floor_area": log(F.col("floor_area")), "age_years": F.year("contract_date") - F.col("built_year"),
        "ln_landprice": log(F.col("landprice_estimate")), "ln_station": F.when(F.col("station_distance_m") > 1, F.log("station_distance_m")).when(F.col("station_distance_m") <= 1, 0.0),
        "apartment": (F.col("property_type") == "マンション").cast("double")}
    usable = sales.select(log(F.col("settled_price")).alias("y"), "hazard_type", "zoning_name", *[
        v.cast("double").alias(k) for k, v in numbers.items()]).dropna(subset=["y", "hazard_type", *numbers]).checkpoint()
    # Hazard classes and zone names are a few dozen at most.
    found = usable.select(F.explode(F.array(
        F.struct(F.lit("hazard").alias("kind"), F.col("hazard_type").alias("value")),
        F.struct(F.lit("zoning").alias("kind"), F.col("zoning_name").alias("value")))).alias("c")).select("c.*").where(
        "value is not null and value <> 'ハザードなし'").distinct().collect()
    classes = sorted((r.kind, r.value) for r in found)
    flags = [F.coalesce(F.col(f"{kind}_{'type' if kind == 'hazard' else 'name'}") == value, F.lit(False)).cast("double") for kind, value in classes]
    rows = usable.select("y", F.array(*numbers, *flags).alias("x"))
    return sales.sparkSession.createDataFrame(
        fit_terms(rows, [*numbers, *[f"{kind}:{value}" for kind, value in classes]]), "term string, coefficient double, std_error double, n_contracts long")
