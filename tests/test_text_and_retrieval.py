"""Text jobs: backends, chunking law, extraction, masking, vector search."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from estatelake.operators import masking, retrieval, text


def test_chunk_windows_follow_the_overlap_rule(spark):
    docs = spark.createDataFrame([(1, "あ" * 1000, "en", "s"), (2, "", "en", "s"), (3, None, "en", "s"),
                                  (4, "x" * 500, "en", "s"), (5, "y" * 501, "en", "s")],
                                 "doc_id bigint, text string, lang string, source string")
    ch = {r.chunk_id: r for r in text.chunk_documents(docs).collect()}
    assert sorted(ch) == ["1-0", "1-1", "1-2", "4-0", "5-0", "5-1"]
    assert len(ch["1-0"].chunk_to_embed) == 500 and len(ch["1-2"].chunk_to_embed) == 100
    assert ch["5-1"].chunk_to_embed == "y" * 51


def test_embedding_is_deterministic_and_fixed_length(spark):
    c = spark.createDataFrame([("a", "同じ文章です"), ("b", "同じ文章です"), ("c", "別の内容")],
                              "chunk_id string, chunk_to_embed string")
    v = {r.chunk_id: r.embedding for r in text.hashed_ngram_embedding(c).collect()}
    assert v["a"] == v["b"] and len(v["c"]) == text.EMBED_DIM


def test_backend_errors_are_recorded_per_row(spark):
    # made-up memos for the test; one makes the stub backend fail
    df = spark.createDataFrame([("IQ1", "ローンの相談"), ("IQ2", "FAIL"), ("IQ3", "その他")],
                               "inquiry_id string, memo string")

    def flaky(s: pd.Series) -> pd.DataFrame:
        if (s == "FAIL").any():
            raise ValueError("backend down")
        return pd.DataFrame({"topic": ["住宅ローン相談"] * len(s)})

    out = {r.inquiry_id: r for r in text.classify_memos(df, flaky).collect()}
    assert out["IQ2"].topic is None and "backend down" in out["IQ2"].error
    assert out["IQ1"].topic == "住宅ローン相談" and out["IQ1"].error is None


def test_default_classifier_is_width_insensitive(spark):
    df = spark.createDataFrame([("1", "ﾘﾌｫｰﾑの相談"), ("2", "リフォームの相談"), ("3", "日程の確認")],
                               "inquiry_id string, memo string")
    out = {r.inquiry_id: r.topic for r in text.classify_memos(df).collect()}
    assert out["1"] == out["2"] == "リフォーム相談" and out["3"] == "その他"


def test_profile_extraction_rules(spark):
    # made-up memo with a fictitious phone number
    df = spark.createDataFrame([("IQ1", 7, "予算３５００万円。年収６００万円。夫婦と子供2人。戸建希望。連絡先 000-1234-5678。")],
                               "inquiry_id string, customer_id bigint, memo string")
    r = text.extract_profile(df).first()
    assert (r.budget_max, r.family, r.life_stage, r.wanted_type) == (35_000_000, "夫婦と子供", "family", "戸建")
    assert "600" in r.income_range and all("5678" not in str(v) for v in r)


def test_masks(spark):
    # made-up customer rows
    df = spark.createDataFrame([(1, "山田 太郎", "０００－１２３４－５６７８"), (2, None, "+81-90-1111-2222")],
                               "customer_id bigint, name string, phone string")
    for c in ("age", "gender", "life_stage", "registered_office_id"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    v = {r.customer_id: r for r in masking.secure_customers(df, "analyst").collect()}
    assert v[1].name == "***" and v[1].phone == "***-****-5678" and v[2].name is None
    assert v[2].phone == "+**-**-****-2222"
    a = {r.customer_id: r for r in masking.secure_customers(df, "admin").collect()}
    assert a[1].name == "山田 太郎"
    addr = spark.createDataFrame([("東京都原橋区本町３丁目5-1",), ("番地なし",)], "a string")
    got = [r[0] for r in addr.select(masking.mask_address(F.col("a"), "viewer")).collect()]
    assert got == ["東京都原橋区本町3丁目***", "***"]


def test_vector_search_equals_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)], int(i % 3)) for i in range(700)]
    rows += [(900, [0.0] * 8, 1), (901, None, 1), (902, [1.0] * 8, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {(r.query_id, r.hit_rank): (r.vec_id, r.similarity)
           for r in retrieval.vector_search(df, 4, block_size=64).collect()}
    vecs = {i: np.array(v, dtype=np.float32).astype(np.float64) for i, v, _ in rows[:700]}
    for q in range(0, 700, 37):
        cands = [(i, float(vecs[q] @ vecs[i] / np.linalg.norm(vecs[q]) / np.linalg.norm(vecs[i])))
                 for i in vecs if i != q and i % 3 == q % 3]
        best = sorted(cands, key=lambda t: (-t[1], t[0]))[:4]
        assert [got[(q, k + 1)][0] for k in range(4)] == [b[0] for b in best]
    assert not any(q in (900, 901, 902) for q, _ in got)


def test_copied_vectors_rank_by_id(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16)).tolist()
    df = spark.createDataFrame([(i, base[i % 40], "a") for i in range(200)], "vec_id long, embedding array<double>, label string")
    ranked = {(r.query_id, r.hit_rank): r.vec_id for r in retrieval.vector_search(df, 4, block_size=32).collect()}
    for query in range(200):
        assert [ranked[query, rank] for rank in range(1, 5)] == [i for i in range(query % 40, 200, 40) if i != query]


def test_a_task_meets_vectors_one_by_one_and_a_bounded_number_of_blocks(spark):
    rng = np.random.default_rng(7)
    df = spark.createDataFrame([(i, rng.normal(size=4).tolist(), "a") for i in range(400)], "vec_id long, embedding array<double>, label string")
    looks = retrieval._looks(retrieval.usable_vectors(df, "vec_id", "embedding", "label"), 8)
    assert dict(looks.dtypes)["vec"] == "array<double>"
    blocks = looks.groupBy("home", "part").agg(F.countDistinct("blk").alias("n"))
    assert blocks.agg(F.max("n")).first()[0] <= retrieval.BLOCKS_PER_PART + 1 and blocks.where("part > 0").count() > 0
    small, large = (sorted(map(tuple, retrieval.vector_search(df, 3, block_size=size).collect())) for size in (8, 1000))
    assert small == large and len(small) == 1200
