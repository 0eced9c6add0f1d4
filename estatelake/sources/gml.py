"""Polygon layers delivered as GML 3.2, read with Spark's XML source.

Such files keep geometry apart from the features: a feature names its surface, a surface the
curves along its border, and neighbours share a curve, one of them in the opposite direction
(``OrientableCurve``).  Each kind of element is one table here, and references are joins
within a file, so a file of any size is put together by many tasks.  Polygons written inside
a feature are found the same way, by their own ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.sources.shapes import geometry_summary
from estatelake.sources.sinks import persist_run_table

_LINK = "struct<_href:string,Surface:struct<_id:string>,Polygon:struct<_id:string>>"
_PROPERTY = (f"struct<_href:string,Surface:struct<_id:string>,Polygon:struct<_id:string>,"
             f"MultiSurface:struct<surfaceMember:array<{_LINK}>>>")
_RING = ("struct<Ring:struct<curveMember:array<struct<_href:string,Curve:struct<_id:string>>>>,"
         "LinearRing:struct<posList:string>>")
_PATCH = f"struct<exterior:{_RING},interior:array<{_RING}>>"


def _elements(spark: SparkSession, folder: str, tag: str, schema: str) -> DataFrame:
    reader = spark.read.format("xml").option("rowTag", tag).option("ignoreNamespace", True).option("mode", "FAILFAST")
    return reader.option("recursiveFileLookup", True).schema(schema).load(folder).withColumn("file", F.col("_metadata.file_path"))


def _pairs(pos_list: Column) -> Column:
    """Coordinates in written order: an array of (first, second)."""
    numbers = F.transform(F.filter(F.split(pos_list, r"\s+"), lambda t: t != ""), lambda t: t.cast("double"))
    firsts = F.filter(numbers, lambda _, i: i % 2 == 0)
    seconds = F.filter(numbers, lambda _, i: i % 2 == 1)
    return F.zip_with(firsts, seconds, lambda a, b: F.struct(a.alias("first"), b.alias("second")))


def _target(link: Column) -> Column:
    """The id that a link names, or that of the element written in its place."""
    return F.coalesce(F.regexp_replace(link["_href"], "^#", ""), link["Surface"]["_id"], link["Polygon"]["_id"])


def _joined(lines: Column) -> Column:
    """Lines that follow each other as one; each but the first starts where the last one ended."""
    return F.flatten(F.transform(lines, lambda line, i: F.when(i == 0, line["points"]).otherwise(
        F.slice(line["points"], F.lit(2), F.greatest(F.size(line["points"]) - 1, F.lit(0))))))


def _curves(spark: SparkSession, folder: str) -> DataFrame:
    """(file, curve, points) of plain curves and of those that run along another one."""
    plain = _elements(spark, folder, "Curve", "_id string, segments struct<LineStringSegment:array<struct<posList:string>>>").select(
        "file", F.col("_id").alias("curve"),
        _joined(F.transform("segments.LineStringSegment", lambda s: F.struct(_pairs(s["posList"]).alias("points")))).alias("points"))
    along = _elements(spark, folder, "OrientableCurve", "_id string, _orientation string, baseCurve struct<_href:string>").select(
        "file", "_id", "_orientation", F.regexp_replace("baseCurve._href", "^#", "").alias("curve"))
    turned = along.join(plain, ["file", "curve"]).select(
        "file", F.col("_id").alias("curve"), F.when(F.col("_orientation") == "-", F.reverse("points")).otherwise(F.col("points")).alias("points"))
    return plain.union(turned)


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    """(file, surface, srs, part_no, rings): every polygon with its outline first."""
    surfaces = _elements(spark, folder, "Surface", f"_id string, _srsName string, patches struct<PolygonPatch:array<{_PATCH}>>")
    polygons = _elements(spark, folder, "Polygon", f"_id string, _srsName string, exterior {_RING}, interior array<{_RING}>")
    patches = surfaces.select("file", "_id", "_srsName", F.posexplode("patches.PolygonPatch").alias("part_no", "patch")).union(
        polygons.select("file", "_id", "_srsName", F.lit(0), F.struct("exterior", "interior")))
    none = F.array().cast(f"array<{_RING}>")
    rings = patches.select("file", F.col("_id").alias("surface"), F.col("_srsName").alias("srs"), "part_no", F.posexplode(
        F.concat(F.array("patch.exterior"), F.coalesce("patch.interior", none))).alias("ring_no", "ring"))
    written = F.array(F.struct(F.lit(None).cast("string").alias("curve"), F.col("ring.LinearRing.posList").alias("pos_list")))
    named = F.transform("ring.Ring.curveMember", lambda m: F.struct(
        F.coalesce(F.regexp_replace(m["_href"], "^#", ""), m["Curve"]["_id"]).alias("curve"), F.lit(None).cast("string").alias("pos_list")))
    members = rings.select("file", "surface", "srs", "part_no", "ring_no", F.posexplode(
        F.when(F.col("ring.LinearRing").isNotNull(), written).otherwise(named)).alias("place", "member")).select("*", "member.*")
    missing = F.raise_error(F.concat(F.lit("no curve "), F.coalesce("curve", F.lit("?")), F.lit(" in "), F.col("file")))
    points = F.coalesce(_pairs(F.col("pos_list")), F.col("points"), missing).alias("points")
    lines = members.join(_curves(spark, folder), ["file", "curve"], "left").select(
        "file", "surface", "srs", "part_no", "ring_no", F.struct("place", points).alias("line"))
    # One shuffle by surface serves both groupings.
    whole = lines.repartition("file", "surface").groupBy("file", "surface", "srs", "part_no", "ring_no").agg(
        _joined(F.array_sort(F.collect_list("line"))).alias("points"))
    return whole.groupBy("file", "surface", "srs", "part_no").agg(
        F.array_sort(F.collect_list(F.struct("ring_no", "points"))).alias("rings"))


def read_gml(spark: SparkSession, folder: str, feature_tag: str, attributes: str, geometry_tag: str = "bounds") -> DataFrame:
    """One row for each ``feature_tag`` element: its ``attributes`` (a schema string), ``crs`` and ``geometry``.

    ``geometry_tag`` is the child that holds or names the surface.  Coordinates come as x (east)
    and y (north).  Files write north first, as the coordinate systems define it, but for
    surfaces whose system has the short name ``EPSG:n``.  A feature without a surface has a null
    geometry; a border that names a missing curve is an error.
    """
    features = _elements(spark, folder, feature_tag, f"_id string, {attributes}, {geometry_tag} {_PROPERTY}")
    link = F.col(geometry_tag)
    several = F.transform(link["MultiSurface"]["surfaceMember"], _target)
    surfaces = features.select("file", "_id", F.posexplode(F.coalesce(several, F.array(_target(link)))).alias("member", "surface"))
    north_first = ~F.coalesce(F.col("srs").startswith("EPSG:"), F.lit(False))
    rings = F.transform("rings", lambda ring: F.transform(ring["points"], lambda p: F.struct(
        F.when(north_first, p["second"]).otherwise(p["first"]).alias("x"), F.when(north_first, p["first"]).otherwise(p["second"]).alias("y"))))
    shapes = surfaces.join(_parts(spark, folder), ["file", "surface"]).select(
        "file", "_id", "srs", F.struct("member", "part_no", rings.alias("rings")).alias("part")).groupBy("file", "_id").agg(
        F.max("srs").alias("srs"), F.array_sort(F.collect_list("part")).alias("parts"))
    code = F.regexp_extract("srs", r"(\d+)$", 1)
    columns = [c for c in features.columns if c not in ("file", "_id", geometry_tag)]
    return features.join(shapes, ["file", "_id"], "left").select(
        *columns, F.when(code != "", F.concat(F.lit("EPSG:"), code)).otherwise(F.col("srs")).alias("crs"), F.col("parts.rings").alias("geometry"))


def ingest_gml(spark: SparkSession, folder: str, feature_tag: str = "MapArea") -> DataFrame:
    """Stored bronze rows: feature id, layer, source file, CRS and a geometry summary."""
    found = read_gml(spark, folder, feature_tag, "feature_id bigint, layer string, source_file string")
    return persist_run_table(found.select("feature_id", "layer", "source_file", "crs", *geometry_summary()), "map_areas_gml")
