"""Text enrichment: memo topics, profile extraction, transcripts, document parsing,
chunking and embedding.

Model-backed steps take a *pluggable batch backend*: a function from a
pandas Series of texts to a pandas DataFrame of outputs, run on executors
through ``mapInPandas`` (Arrow batches).  A failing batch is retried row by
row so one bad input yields one row with an ``error`` message instead of
failing the job.  Each step ships a deterministic default that runs as
plain column expressions, so the data flow works with no model at all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelake.functions.core import trim_blanks
from estatelake.functions.text import nfkc

# Memo topics: mortgage consultation, renovation consultation, hazard concern, other.
TOPIC_LABELS = ("住宅ローン相談", "リフォーム相談", "ハザード懸念", "その他")
# Keywords that signal each topic in the default classifier (after NFKC).
TOPIC_KEYWORDS = {
    "住宅ローン相談": ("ローン", "融資", "借入", "金利"),
    "リフォーム相談": ("リフォーム", "改装", "リノベ", "修繕"),
    "ハザード懸念": ("ハザード", "浸水", "洪水", "土砂", "災害", "地震"),
}
OTHER_TOPIC = "その他"

Backend = Callable[[pd.Series], pd.DataFrame]


def run_backend(df: DataFrame, text_col: str, key_cols: list[str], backend: Backend,
                output_schema: str) -> DataFrame:
    """Apply a batch backend to ``text_col``; output key columns, backend columns, ``error``."""
    out_schema = StructType.fromDDL(output_schema)
    in_df = df.select(*key_cols, F.col(text_col).alias("_text"))
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in in_df.schema.fields if f.name in key_cols)
    full_schema = f"{key_ddl}, {output_schema}, error string"
    names = [f.name for f in out_schema.fields]

    def apply(batches):
        for pdf in batches:
            texts = pdf["_text"]
            try:
                res = backend(texts).reset_index(drop=True)
                err = pd.Series([None] * len(pdf), dtype=object)
            except Exception:
                rows, errs = [], []
                for t in texts:
                    try:
                        rows.append(backend(pd.Series([t])).iloc[0].to_dict())
                        errs.append(None)
                    except Exception as e:
                        rows.append({n: None for n in names})
                        errs.append(f"{type(e).__name__}: {e}")
                res = pd.DataFrame(rows, columns=names)
                err = pd.Series(errs, dtype=object)
            out = pdf[key_cols].reset_index(drop=True)
            for n in names:
                out[n] = res[n] if n in res else None
            out["error"] = err
            yield out

    return in_df.mapInPandas(apply, full_schema)


def non_empty_memos(inquiries: DataFrame) -> DataFrame:
    m = trim_blanks("memo")
    return inquiries.filter(m.isNotNull() & (F.length(m) > 0))


def default_topic(memo: Column) -> Column:
    """Label with the most keyword hits (ties by label order); no hit gives その他."""
    text = nfkc(memo)

    def hits(word: str) -> Column:
        without = F.octet_length(F.replace(text, F.lit(word), F.lit("")))
        return F.when(F.contains(text, F.lit(word)), ((F.octet_length(text) - without) / len(word.encode())).cast("int")).otherwise(0)

    scored = [F.struct(sum(map(hits, kws), F.lit(0)).alias("hits"), F.lit(-i).alias("order"), F.lit(label).alias("label"))
              for i, (label, kws) in enumerate(TOPIC_KEYWORDS.items())]
    none = F.struct(F.lit(0).alias("hits"), F.lit(1).alias("order"), F.lit(OTHER_TOPIC).alias("label"))
    return F.greatest(none, *scored)["label"]


def classify_memos(inquiries: DataFrame, backend: Backend | None = None) -> DataFrame:
    """(inquiry_id, topic, error) for each inquiry with a non-empty memo."""
    memos = non_empty_memos(inquiries)
    if backend is None:
        return memos.select("inquiry_id", default_topic(F.col("memo")).alias("topic"),
                            F.lit(None).cast("string").alias("error"))
    out = run_backend(memos, "memo", ["inquiry_id"], backend, "topic string")
    return out.withColumn("topic", F.when(F.col("topic").isin(list(TOPIC_LABELS)), F.col("topic"))
                          .when(F.col("error").isNull(), F.lit(OTHER_TOPIC)))


PROFILE_SCHEMA = "income_range string, family string, life_stage string, wanted_type string, budget_max bigint"

# Family wording in memos -> (family, life stage): single, couple, couple with children.
FAMILY_PATTERNS = (("夫婦と子供", "family"), ("夫婦", "couple"), ("単身", "single"))
# Wanted property type wording -> type: detached house, apartment.
WANTED_PATTERNS = (("戸建希望", "戸建"), ("マンション希望", "マンション"))


def default_profile(memo: Column) -> list[Column]:
    t = nfkc(memo)
    budget = F.nullif(F.regexp_extract(t, r"予算([0-9]+)万円", 1), F.lit("")).cast("bigint") * 10000
    income = F.nullif(F.regexp_extract(t, r"年収([0-9]+万円)", 1), F.lit(""))
    family = F.lit(None).cast("string")
    stage = F.lit(None).cast("string")
    for word, st in reversed(FAMILY_PATTERNS):
        family = F.when(F.instr(t, word) > 0, F.lit(word)).otherwise(family)
        stage = F.when(F.instr(t, word) > 0, F.lit(st)).otherwise(stage)
    wanted = F.lit(None).cast("string")
    for word, typ in reversed(WANTED_PATTERNS):
        wanted = F.when(F.instr(t, word) > 0, F.lit(typ)).otherwise(wanted)
    return [income.alias("income_range"), family.alias("family"), stage.alias("life_stage"),
            wanted.alias("wanted_type"), F.when(budget > 0, budget).alias("budget_max")]


def extract_profile(inquiries: DataFrame, backend: Backend | None = None) -> DataFrame:
    memos = non_empty_memos(inquiries)
    if backend is None:
        return memos.select("inquiry_id", "customer_id", *default_profile(F.col("memo")),
                            F.lit(None).cast("string").alias("error"))
    out = run_backend(memos, "memo", ["inquiry_id", "customer_id"], backend, PROFILE_SCHEMA)
    return out.withColumn("life_stage", F.when(
        F.col("life_stage").isin("single", "couple", "family", "senior"), F.col("life_stage"))) \
        .withColumn("budget_max", F.when(F.col("budget_max") > 0, F.col("budget_max")))


PROFILE_FIELDS = ("income_range", "family", "life_stage", "wanted_type", "budget_max")


def customers_enriched(customers: DataFrame, profiles: DataFrame, inquiries: DataFrame) -> DataFrame:
    """Latest non-null extracted value per field (by inquiry date, arrival, id), else the master's."""
    p = profiles.join(inquiries.select("inquiry_id", "inquiry_date", "received_at"), "inquiry_id")
    order = F.struct("inquiry_date", "received_at", "inquiry_id")
    latest = p.groupBy("customer_id").agg(*[
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f"_x_{f}") for f in PROFILE_FIELDS])
    j = customers.join(latest, "customer_id", "left")
    return j.select("customer_id", *[F.coalesce(f"_x_{f}", f).alias(f) for f in PROFILE_FIELDS])


RECORDING_PATTERN = r"recording_([0-9]+)\.mp3"


def recording_inquiry_id(path: Column) -> Column:
    """recording_NN.mp3 -> 'IQ' + NN zero-padded to at least six digits."""
    n = F.nullif(F.regexp_extract(path, RECORDING_PATTERN, 1), F.lit(""))
    return F.when(n.isNotNull(), F.format_string("IQ%06d", n.cast("long")))


def utf8_passthrough(contents: pd.Series) -> pd.DataFrame:
    """Stand-in speech backend for recordings whose payload is UTF-8 text.

    Such text recordings end with one newline, which is not part of the speech.
    """
    def decode(c):
        if c is None:
            return None
        t = bytes(c).decode("utf-8")
        return t[:-1] if t.endswith("\n") else t
    return pd.DataFrame({"transcript": [decode(c) for c in contents]})


def transcribe(recordings: DataFrame, backend: Backend = utf8_passthrough) -> DataFrame:
    """(path, inquiry_id, transcript, error) for binary recordings (path, content)."""
    out = run_backend(recordings, "content", ["path"], backend, "transcript string")
    return out.select("path", recording_inquiry_id(F.col("path")).alias("inquiry_id"), "transcript", "error")


def inquiries_enriched(inquiries: DataFrame, topics: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Each inquiry with its memo's topic, its call's transcript, and the errors of both backends."""
    t = transcripts.filter(F.col("inquiry_id").isNotNull()).groupBy("inquiry_id").agg(
        F.min(F.struct("path", "transcript", "error")).alias("_t"))
    return (inquiries.select("inquiry_id", "customer_id", "office_id", "property_id")
            .join(topics.select("inquiry_id", "topic", F.col("error").alias("topic_error")), "inquiry_id", "left")
            .join(t.select("inquiry_id", F.col("_t.transcript").alias("transcript"), F.col("_t.error").alias("transcript_error")),
                  "inquiry_id", "left"))


CHUNK_SIZE = 500
CHUNK_OVERLAP = 50


def chunk_documents(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Overlapping windows of code points: chunk k covers [k*(size-overlap), +size)."""
    step = size - overlap
    d = docs.filter(F.col("text").isNotNull() & (F.length("text") > 0))
    n = F.greatest(F.lit(1), F.ceil((F.length("text") - overlap) / F.lit(step)).cast("int"))
    c = d.select("doc_id", "source", "lang", "text", F.posexplode(F.sequence(F.lit(0), n - 1)).alias("_p", "k"))
    return c.select(
        F.concat_ws("-", F.col("doc_id").cast("string"), F.col("k").cast("string")).alias("chunk_id"),
        "doc_id", F.col("k").cast("int").alias("chunk_index"), F.col("source").alias("doc_type"), "lang",
        F.expr(f"substring(text, k * {step} + 1, {size})").alias("chunk_to_embed"))


EMBED_DIM = 64
NGRAM = 3


def ngram_vectors(texts: pd.Series, dim: int = EMBED_DIM, n: int = NGRAM) -> pd.Series:
    """L2-normalised counts of hashed character n-grams, vectorised per text with numpy."""
    import numpy as np

    out = []
    for t in texts:
        if t is None:
            out.append(None)
            continue
        cps = np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        if len(cps) < n:
            cps = np.concatenate([cps, np.zeros(n - len(cps), dtype=np.uint64)])
        h = np.zeros(len(cps) - n + 1, dtype=np.uint64)
        for j in range(n):
            h = h * np.uint64(1_000_003) + cps[j:len(cps) - n + 1 + j]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0x9E3779B97F4A7C15)
        v = np.bincount((h >> np.uint64(40)) % np.uint64(dim), minlength=dim).astype(np.float64)
        norm = np.linalg.norm(v)
        out.append((v / norm if norm > 0 else v).astype(np.float32))
    return pd.Series(out)


def _ngram_batch(texts: pd.Series) -> pd.Series:
    return ngram_vectors(texts)


@lru_cache(maxsize=1)
def _ngram_udf():
    return F.pandas_udf(_ngram_batch, "array<float>")


def hashed_ngram_embedding(chunks: DataFrame, text_col: str = "chunk_to_embed", key: str = "chunk_id") -> DataFrame:
    """Default embedder: hashed character n-gram counts, L2-normalised, fixed length.

    Runs in Arrow batches on executors (numpy per chunk, no per-character
    rows); equal texts always get equal vectors.
    """
    return chunks.select(key, _ngram_udf()(F.col(text_col)).alias("embedding"))
