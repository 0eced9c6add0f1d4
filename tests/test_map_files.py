"""Map files as agencies deliver them: GML with shared borders, Shapefiles larger than one block."""

import struct

import pytest

from estatelake.sources import gml, shapes

# A made-up document: two neighbours share curve c2, which the second one follows backwards.
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<a:Dataset xmlns:a="urn:example:a" xmlns:gml="http://www.opengis.net/gml/3.2" xmlns:xlink="http://www.w3.org/1999/xlink">
 <gml:Curve gml:id="c1"><gml:segments><gml:LineStringSegment><gml:posList>
   2 1
   0 1  0 0
   2 0</gml:posList></gml:LineStringSegment></gml:segments></gml:Curve>
 <gml:Curve gml:id="c2"><gml:segments>
   <gml:LineStringSegment><gml:posList>2 0 2.5 0.5</gml:posList></gml:LineStringSegment>
   <gml:LineStringSegment><gml:posList>2.5 0.5 2 1</gml:posList></gml:LineStringSegment></gml:segments></gml:Curve>
 <gml:OrientableCurve gml:id="r2" orientation="-"><gml:baseCurve xlink:href="#c2"/></gml:OrientableCurve>
 <gml:Curve gml:id="c3"><gml:segments><gml:LineStringSegment><gml:posList>2 0 4 0 4 1 2 1</gml:posList></gml:LineStringSegment></gml:segments></gml:Curve>
 <gml:Surface gml:id="s1" srsName="urn:ogc:def:crs:EPSG::6668"><gml:patches><gml:PolygonPatch><gml:exterior><gml:Ring>
   <gml:curveMember xlink:href="#c1"/><gml:curveMember xlink:href="#c2"/></gml:Ring></gml:exterior></gml:PolygonPatch></gml:patches></gml:Surface>
 <gml:Surface gml:id="s2" srsName="urn:ogc:def:crs:EPSG::6668"><gml:patches><gml:PolygonPatch><gml:exterior><gml:Ring>
   <gml:curveMember xlink:href="#c3"/><gml:curveMember xlink:href="#r2"/></gml:Ring></gml:exterior></gml:PolygonPatch></gml:patches></gml:Surface>
 <a:Zone gml:id="f1"><a:name>商業</a:name><a:bounds xlink:href="#s1"/></a:Zone>
 <a:Zone gml:id="f2"><a:name>both</a:name><a:bounds><gml:MultiSurface><gml:surfaceMember xlink:href="#s2"/><gml:surfaceMember xlink:href="#s1"/></gml:MultiSurface></a:bounds></a:Zone>
 <a:Zone gml:id="f3"><a:name>none</a:name></a:Zone>
</a:Dataset>"""
# The same ids in another file, with the polygon inside the feature and x first.
INLINE = """<a:Dataset xmlns:a="urn:example:a" xmlns:gml="http://www.opengis.net/gml/3.2">
 <a:Zone gml:id="f1"><a:name>hole</a:name><a:bounds><gml:Polygon gml:id="s1" srsName="EPSG:6677">
  <gml:exterior><gml:LinearRing><gml:posList>0 0 0 9 8 9 8 0 0 0</gml:posList></gml:LinearRing></gml:exterior>
  <gml:interior><gml:LinearRing><gml:posList>1 1 2 1 2 2 1 1</gml:posList></gml:LinearRing></gml:interior></gml:Polygon></a:bounds></a:Zone>
</a:Dataset>"""


def test_gml_references_are_followed_within_each_file(spark, tmp_path):
    (tmp_path / "a.gml").write_text(SHARED, encoding="utf-8")
    (tmp_path / "b.gml").write_text(INLINE, encoding="utf-8")
    rows = {r.name: r for r in gml.read_gml(spark, str(tmp_path), "Zone", "name string").collect()}
    at = lambda name: [[[(p.x, p.y) for p in ring] for ring in part] for part in rows[name].geometry]
    west = [(1, 2), (1, 0), (0, 0), (0, 2), (0.5, 2.5), (1, 2)]
    east = [(0, 2), (0, 4), (1, 4), (1, 2), (0.5, 2.5), (0, 2)]
    assert at("商業") == [[west]] and at("both") == [[east], [west]] and rows["none"].geometry is None
    assert at("hole") == [[[(0, 0), (0, 9), (8, 9), (8, 0), (0, 0)], [(1, 1), (2, 1), (2, 2), (1, 1)]]]
    assert {r.crs for r in rows.values()} == {"EPSG:6668", "EPSG:6677", None}


def test_gml_with_a_missing_curve_fails_by_name(spark, tmp_path):
    (tmp_path / "a.gml").write_text(SHARED.replace('gml:id="c3"', 'gml:id="c9"'), encoding="utf-8")
    with pytest.raises(Exception, match="no curve c3"):
        gml.read_gml(spark, str(tmp_path), "Zone", "name string").collect()


def write_set(folder, name: str, n: int, n_rows: int) -> None:
    """Triangles numbered in their attribute and in their first x."""
    records = b"".join(struct.pack(">ii", i + 1, 56) + struct.pack("<i4d3i8d", 5, i, 0, i + 1, 1, 1, 4, 0, i, 0, i, 1, i + 1, 0, i, 0) for i in range(n))
    (folder / f"{name}.shp").write_bytes(bytes(100) + records)
    (folder / f"{name}.shx").write_bytes(bytes(100) + b"".join(struct.pack(">ii", 50 + 60 * i, 56) for i in range(n)))
    field = b"no".ljust(11, b"\0") + b"N" + bytes(4) + bytes([6, 0]) + bytes(14)
    (folder / f"{name}.dbf").write_bytes(struct.pack("<4BIHH20x", 3, 124, 1, 1, n_rows, 65, 7) + field + b"\r" + b"".join(b" %6d" % i for i in range(n_rows)))


def test_large_shapefile_is_decoded_in_blocks(spark, tmp_path, monkeypatch):
    write_set(tmp_path, "many", 150_000, 150_000)
    write_set(tmp_path, "none", 0, 0)
    found = shapes.read_shapefiles(spark, str(tmp_path))
    assert found.where("attributes['no'] = record_no and geometry[0][0][0].x = record_no").count() == found.count() == 150_000
    index = spark.read.format("binaryFile").load(f"{tmp_path}/many.shx").select(shapes.record_blocks("content").alias("b")).first().b
    assert len(index) == 2 and sum(b.n for b in index) == 150_000


def test_shapefile_with_missing_attribute_rows_fails(spark, tmp_path):
    write_set(tmp_path, "short", 3, 2)
    with pytest.raises(Exception, match="3 shapes but 2 attribute rows"):
        shapes.read_shapefiles(spark, str(tmp_path)).collect()
