"""Documents as sections, and their statements beside the facts."""

import json

from pyspark.sql import functions as F

from estatelake.operators import documents
from estatelake.plans import text_jobs

PAGE = """<!DOCTYPE html><html lang="ja"><head><title>A <b>house</b></title><style>p{}</style></head><body><p>Before
<h1>Terms</h1><p>用途地域：商業地域</p><p class=x>plain <i>text</i><h2>Price</h2><!-- <p>hidden</p> --><p>価格: 10</p><h3>Tax</h3>
<h2>Area</h2><p>価格: 20</p><pre>no block</pre><h1>End</h1><a href="/more">more</a></body></html>"""


def test_paragraphs_sit_under_their_headings(spark):
    pages = spark.createDataFrame([(1, "http://x/jyusetsu_1", PAGE), (2, None, None), (3, "u", "no tags")], "page_id bigint, url string, html string")
    rows = {r.doc_id: r for r in documents.parse_documents(pages).withColumn("parsed", F.to_json("parsed")).collect()}
    got = json.loads(rows[1].parsed)
    assert [(s["level"], s.get("heading"), s.get("parent"), s["paragraphs"]) for s in got["sections"]] == [
        (0, None, None, ["Before"]), (1, "Terms", None, ["用途地域：商業地域", "plain text"]), (2, "Price", 1, ["価格: 10"]),
        (3, "Tax", 2, []), (2, "Area", 1, ["価格: 20"]), (1, "End", None, [])]
    assert got["fields"] == {"用途地域": "商業地域", "価格": "10"} and (got["title"], got["lang"], got["links"]) == ("A house", "ja", ["/more"])
    assert (rows[1].doc_type, rows[1].n_sections, rows[1].n_paragraphs) == ("disclosure", 6, 5)
    assert rows[2].n_sections == rows[3].n_sections == 0


def test_another_extractor_can_take_its_place(spark):
    def plain_text(rows):
        blocks = F.array(F.struct(F.lit(1).alias("level"), F.col("head").alias("text")), F.struct(F.lit(0).alias("level"), F.col("body").alias("text")))
        return rows.select("doc_id", F.lit(None).cast("string").alias("url"), F.lit("t").alias("title"), F.lit(None).cast("string").alias("lang"),
                           F.array().cast("array<string>").alias("links"), blocks.alias("blocks"))

    rows = spark.createDataFrame([(1, "H", "text")], "doc_id bigint, head string, body string")
    got = documents.parse_documents(rows, plain_text).select(F.expr("variant_get(parsed, '$.sections[0].paragraphs[0]', 'string')")).first()
    assert got[0] == "text"


def test_flood_statements_against_the_map(spark):
    line = "東京都\n洪水浸水想定区域："
    docs = spark.createDataFrame([("jyusetsu_1", line + "浸水深ランク3"), ("jyusetsu_2", line + "該当なし"), ("jyusetsu_3", line + "浸水深ランク2"),
                                  ("jyusetsu_4", line + "浸水深ランク1"), ("jyusetsu_5", None), ("notes", line)], "doc_name string, text string")
    floods = spark.createDataFrame([(1, 3), (2, None), (3, None), (4, 5), (5, 1), (6, 1)], "property_id bigint, flood_depth_class int")
    got = {r.property_id: r for r in documents.disclosure_hazard_audit(docs, floods).collect()}
    assert {i: r.finding for i, r in got.items()} == {1: "consistent", 2: "consistent", 3: "overstated", 4: "understated", 5: "understated"}
    assert got[1].flood_passage == "洪水浸水想定区域：浸水深ランク3" and got[2].stated_flood_class is None and got[5].flood_passage is None


def test_backend_errors_are_stored_beside_the_results(spark, sf0001):
    def failing(texts):
        raise ValueError("no model")

    recordings = spark.createDataFrame([("recording_01.mp3", b"hello\n"), ("recording_02.mp3", b"\xff")], "path string, content binary")
    rows = text_jobs.inquiry_text_enrichment(spark, sf0001, recordings, classifier=failing)
    assert rows.where("topic is not null").isEmpty() and not rows.where("topic_error like '%no model%'").isEmpty()
    calls = {r.inquiry_id: r for r in rows.where("transcript is not null or transcript_error is not null").collect()}
    assert all((r.transcript is None) == (r.transcript_error is not None) for r in calls.values())
