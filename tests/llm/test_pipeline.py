"""The corpus pipeline from end to end on small made-up tables with odd rows."""

import random

import pytest

import corpus_pipeline


def words(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    r = random.Random(8)
    root = str(tmp_path_factory.mktemp("corpus"))
    plain = {i: words(r, 120) for i in range(60)}
    passage, item = words(r, 40), words(r, 30)
    made = plain | {100: plain[3], 101: plain[3] + " end", 102: plain[4] + " " + passage, 103: words(r, 100) + " " + passage,
                    104: words(r, 100) + " " + item, 105: "too short", 106: "", 107: None, 108: "spam spam spam " * 60, None: words(r, 90)}
    rows = [(i, t, "en" if i != 5 else None, "s", len(t or ""), "clash") for i, t in made.items()] + [(7, plain[7], "en", "s", 1, "clash")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, rate string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "one two")], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, made, passage


@pytest.mark.parametrize("labelled", [False, True])
def test_each_stage_takes_effect_and_clean_documents_stay(spark, tables, labelled):
    root, made, passage = tables
    labels = [(i, int(i % 5 > 0), int(i % 7 == 0)) for i in range(60)] if labelled else []
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.mode("overwrite").parquet(f"{root}/labels.parquet")
    rows = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id: r.text for r in rows}
    assert not {100, 101, 104, 105, 106, 107, 108} & set(kept)
    assert sum(passage in t for t in kept.values()) <= 1
    clean = [i for i in range(60) if i not in (3, 4)]
    assert all(kept[i] == made[i] for i in clean if i in kept)
    assert all(r.rate > 0 for r in rows)
    # With labels, the mix leaves documents of unwanted domains out.
    assert labelled or {*clean, 102, 103} <= set(kept)


def test_an_empty_corpus_stays_empty(spark, tables, tmp_path):
    root = tables[0]
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
