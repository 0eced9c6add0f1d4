"""Text, document and retrieval jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import documents, retrieval, text
from estatelake.plans.lake import Lake
from estatelake.sources.sinks import persist_run_table


def classify_memos(spark: SparkSession, root: str, backend: text.Backend | None = None) -> DataFrame:
    """Topic of each memo; the stored table also names the error of each row that the backend failed on."""
    return persist_run_table(text.classify_memos(Lake(spark, root).inquiries, backend), "memo_topics").drop("error")


def extract_profile(spark: SparkSession, root: str, backend: text.Backend | None = None) -> DataFrame:
    """Customer profile read from each memo, stored with the backend's errors."""
    return persist_run_table(text.extract_profile(Lake(spark, root).inquiries, backend), "memo_profiles").drop("error")


def inquiry_text_enrichment(spark: SparkSession, root: str, recordings: DataFrame, classifier: text.Backend | None = None,
                            speech: text.Backend = text.utf8_passthrough) -> DataFrame:
    """Write the enriched inquiry table: topic and transcript of each inquiry, with both backends' errors."""
    # Stored once, since both the classifier and the enriched table read them.
    inquiries = persist_run_table(Lake(spark, root).inquiries.select(
        "inquiry_id", "customer_id", "office_id", "property_id", "memo"), "inquiries")
    topics = text.classify_memos(inquiries, classifier)
    return persist_run_table(text.inquiries_enriched(inquiries, topics, text.transcribe(recordings, speech)), "inquiries_enriched")


def customers_enriched(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root)
    profiles = text.extract_profile(lk.inquiries)
    return persist_run_table(text.customers_enriched(lk.customers, profiles, lk.inquiries), "customers_enriched")


def document_index_build(spark: SparkSession, root: str) -> DataFrame:
    """Chunk table and vector table written keyed by chunk_id; returns chunks with vectors."""
    lk = Lake(spark, root)
    chunks = persist_run_table(text.chunk_documents(lk.t.documents), "doc_chunks")
    vectors = persist_run_table(text.hashed_ngram_embedding(chunks), "doc_vectors")
    return chunks.join(vectors, "chunk_id", "left").select(
        "chunk_id", "doc_id", "chunk_index", "doc_type", "lang", "chunk_to_embed", "embedding")


def vector_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return retrieval.vector_search(Lake(spark, root).t.embeddings, k)


def parse_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sections, labelled values and links of every page."""
    return documents.parse_documents(Lake(spark, root).t.pages)


def disclosure_hazard_audit(spark: SparkSession, root: str, disclosures: DataFrame) -> DataFrame:
    """Flood statements of disclosure documents (doc_name, text) against the current map."""
    return documents.disclosure_hazard_audit(disclosures, Lake(spark, root, store_properties=True).hazards)


def document_fact_join(spark: SparkSession, root: str, disclosures: DataFrame) -> DataFrame:
    """Each property's facts and sales beside the flood passage of its own disclosure document."""
    lake = Lake(spark, root, store_properties=True)
    audit = documents.disclosure_hazard_audit(disclosures, lake.hazards)
    return documents.document_fact_join(audit, lake.properties, lake.facts(with_hazard=False))
