"""Parsed documents: sections with their paragraphs, labelled lines, and checks against facts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An extractor turns raw documents into (doc_id, url, title, lang, links, blocks).  ``blocks`` are the
# headings and paragraphs in reading order: (level, text), with level 0 for a paragraph.
Extractor = Callable[[DataFrame], DataFrame]

_BLOCK = r"(?is)<(h[1-6]|p)\b[^>]*>(.*?)(?=</\1\s*>|<(?:h[1-6]|p)\b|\z)"
# A label of at most 30 characters, a colon, and its value.
LABELLED_LINE = r"^\s*([^:：\s][^:：]{0,29})[:：]\s*(.+?)\s*$"
FLOOD_LABEL = "洪水浸水想定区域"


def _plain(html: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(html, r"<[^>]+>", " "), r"\s+", " "))


def html_blocks(pages: DataFrame) -> DataFrame:
    """The extractor for web pages (page_id, url, html); scripts, styles and comments are left out."""
    body = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>|<!--.*?-->", " ")
    rows = pages.select(F.col("page_id").alias("doc_id"), "url", body.alias("body"))
    find = lambda pattern, group=1: F.regexp_extract_all("body", F.lit(pattern), F.lit(group))
    blocks = F.zip_with(find(_BLOCK, 1), find(_BLOCK, 2), lambda tag, text: F.struct(
        F.coalesce(F.try_element_at(F.split(F.lower(tag), "h"), F.lit(2)), F.lit("0")).cast("int").alias("level"), _plain(text).alias("text")))
    return rows.select(
        "doc_id", "url", _plain(F.regexp_extract("body", r"(?is)<title[^>]*>(.*?)</title>", 1)).alias("title"),
        F.nullif(F.regexp_extract("body", r"(?i)<html[^>]*\blang=[\"']?([\w-]+)", 1), F.lit("")).alias("lang"),
        find(r"(?i)<a\b[^>]*\bhref=\"([^\"]*)\"").alias("links"), blocks.alias("blocks"))


def sections(blocks: Column) -> Column:
    """Blocks as sections: (level, heading, parent, paragraphs).

    A paragraph belongs to the heading before it; those before any heading form a section
    without one.  ``parent`` is the place of the section that a section lies in, null at the top.
    """
    places = F.filter(F.sequence(F.lit(0), F.size(blocks)), lambda i: (i == 0) | (F.get(blocks, i - 1)["level"] > 0))
    bounds = F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places) - 1, F.lit(0))), lambda a, b: F.struct(
        a.alias("start"), F.coalesce(b - 1, F.size(blocks)).alias("stop")))
    cut = F.transform(bounds, lambda s: F.struct(
        F.when(s["start"] > 0, F.get(blocks, s["start"] - 1)["level"]).otherwise(0).alias("level"),
        F.when(s["start"] > 0, F.get(blocks, s["start"] - 1)["text"]).alias("heading"),
        F.transform(F.slice(blocks, s["start"] + 1, s["stop"] - s["start"]), lambda b: b["text"]).alias("paragraphs")))
    return F.filter(cut, lambda s: s["heading"].isNotNull() | (F.size(s["paragraphs"]) > 0))


def with_parents(found: Column) -> Column:
    """Add to each section the place of the nearest one before it with a higher heading."""
    def parent(section: Column, at: Column) -> Column:
        above = F.filter(F.slice(F.transform(found, lambda s, i: F.struct(i.alias("i"), s["level"].alias("level"))), 1, at),
                         lambda s: (s["level"] > 0) & (s["level"] < section["level"]))
        return F.struct(section["level"].alias("level"), section["heading"].alias("heading"),
                        F.try_element_at(above, F.lit(-1))["i"].alias("parent"), section["paragraphs"].alias("paragraphs"))

    return F.transform(found, parent)


def labelled_values(lines: Column) -> Column:
    """The values of lines such as ``用途地域：商業地域`` by their labels; the first of equal labels counts."""
    pairs = F.transform(F.filter(lines, lambda x: x.rlike(LABELLED_LINE)), lambda x: F.struct(
        F.regexp_extract(x, LABELLED_LINE, 1).alias("label"), F.regexp_extract(x, LABELLED_LINE, 2).alias("value")))
    first = F.filter(pairs, lambda p, i: ~F.exists(F.slice(pairs, 1, i), lambda q: q["label"] == p["label"]))
    return F.map_from_entries(first)


def parse_documents(documents: DataFrame, extract: Extractor = html_blocks) -> DataFrame:
    """One semi-structured record for each document: title, sections, labelled values and links.

    Disclosure documents are told from brochures by their address.
    """
    rows = extract(documents).withColumn("sections", sections(F.col("blocks")))
    rows = rows.withColumn("sections", with_parents(F.col("sections")))
    paragraphs = F.flatten(F.transform("sections", lambda s: s["paragraphs"]))
    record = F.struct("title", "lang", "sections", labelled_values(paragraphs).alias("fields"), "links")
    return rows.select(
        "doc_id", "url", F.when(F.col("url").rlike("(?i)(jyusetsu|disclosure)"), "disclosure").otherwise("brochure").alias("doc_type"),
        F.parse_json(F.to_json(record)).alias("parsed"), F.size("sections").alias("n_sections"), F.size(paragraphs).alias("n_paragraphs"))


def property_passages(documents: DataFrame, label: str) -> DataFrame:
    """(property_id, doc_name, passage) of each property's own documents (doc_name, text).

    The property is named by the number at the end of the document's name; the passage is
    the document's first line with the label.
    """
    line = F.filter(F.split("text", r"\R"), lambda x: F.startswith(F.ltrim(x), F.lit(label)))
    number = F.regexp_extract("doc_name", r"_([0-9]+)$", 1)
    return documents.where(number != "").select(number.cast("long").alias("property_id"), "doc_name", F.get(line, F.lit(0)).alias("passage"))


def disclosure_hazard_audit(documents: DataFrame, floods: DataFrame) -> DataFrame:
    """Compare each disclosure's flood statement with the current map (property_id, flood_depth_class).

    A statement is ``understated`` if the map now shows deeper water, ``overstated`` if less,
    with no class as the least; a document without a statement states none.
    """
    stated = F.nullif(F.regexp_extract("passage", r"ランク([0-9]+)", 1), F.lit("")).cast("int")
    depth = lambda c: F.coalesce(c, F.lit(0))
    rows = (property_passages(documents, FLOOD_LABEL).join(floods.select("property_id", "flood_depth_class"), "property_id")
            .select("property_id", "doc_name", F.col("passage").alias("flood_passage"), stated.alias("stated_flood_class"),
                    F.col("flood_depth_class").alias("current_flood_class")))
    now, then = depth(F.col("current_flood_class")), depth(F.col("stated_flood_class"))
    return rows.withColumn("finding", F.when(now == then, "consistent").when(now > then, "understated").otherwise("overstated"))


def document_fact_join(audit: DataFrame, properties: DataFrame, facts: DataFrame) -> DataFrame:
    """What a property's documents say beside what is known of it: one row for each property.

    ``facts`` are contract facts with their hazard class; they are summed before the join.
    """
    rate = F.avg(F.try_divide("discount_amount", "listing_price"))
    sold = facts.groupBy("property_id").agg(F.count("*").alias("n_contracts"), F.max("settled_price").alias("highest_settled_price"),
                                            rate.alias("avg_discount_rate"))
    return (properties.select("property_id", "property_type", "area_code", "status", "listing_price")
            .join(audit, "property_id", "left").join(sold, "property_id", "left")
            .withColumn("n_contracts", F.coalesce("n_contracts", F.lit(0))))
