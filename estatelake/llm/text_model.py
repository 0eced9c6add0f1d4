"""Logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features are the distinct words, word pairs and pairs with one word between them of a
whole text, hashed into a fixed number of places.  FTRL gives each place its own
learning rate; its L1 term leaves most weights at zero, so a model is a short list that
every task can hold.  Several labels are learnt at once, one weight column for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.words import Words, mix, text_slices

PLACES = 1 << 20
MAX_LABELLED_ROWS = 10_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1

# Letters, digits and bytes of other scripts stay, in lower case; ASCII punctuation parts words.
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)
_PLAIN[65:91] += 32


def _features(raw: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all features of several texts, and the text of each; place 0 is the bias."""
    words = Words(_PLAIN[raw], begins)
    one = words.hashes()
    text = np.repeat(np.arange(len(begins) - 1), np.diff(words.first))
    places, texts = [one], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        places.append(mix(one[:-gap] * np.uint64(2 * gap + 1) + (one[gap:] << np.uint64(1)))[same])
        texts.append(text[gap:][same])
    return (np.concatenate(places) % np.uint64(PLACES - 1)).astype(np.int64) + 1, np.concatenate(texts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(docs: DataFrame, labels: DataFrame, names: list[str], max_rows: int = MAX_LABELLED_ROWS) -> dict[str, np.ndarray]:
    """Learn the 0/1 columns ``names`` of ``labels`` (doc_id, ...) from the texts of ``docs`` (doc_id, text).

    At most ``max_rows`` labelled rows are used, those with the smallest hash of
    doc_id, so the model is fitted in one task of known size.  Rows with a null
    label are left out; without any row no place has a weight.  Returns the places with a weight and their weights, one
    column for each name.
    """
    chosen = (labels.dropna(subset=["doc_id", *names]).groupBy("doc_id").agg(*[F.max(n).alias(n) for n in names])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, raw, begins in text_slices(batches):
            places, text = _features(raw, begins)
            pairs = np.unique(text * PLACES + places)
            ends = np.searchsorted(pairs, np.arange(len(begins)) * PLACES).astype(np.int32)
            features = pa.ListArray.from_arrays(pa.array(ends), pa.array((pairs % PLACES).astype(np.int32)))
            yield pa.record_batch([part.column(n).cast(pa.int64()) for n in ["doc_id", *names]] + [features],
                                  names=["doc_id", *names, "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        ys = np.column_stack([table[n].to_numpy() for n in names]).astype(np.float64)
        texts = [np.append(f.as_py() if isinstance(f, pa.Scalar) else f, 0).astype(np.int64)
                 for chunk in table["features"].chunks for f in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]
        order = np.argsort(mix(table["doc_id"].to_numpy().view(np.uint64)), kind="stable")
        z, n = np.zeros((PLACES, len(names))), np.zeros((PLACES, len(names)))

        def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

        for _ in range(EPOCHS):
            for i in order:
                at = texts[i]
                w = weights(z[at], n[at])
                g = _sigmoid(w.sum(axis=0)) - ys[i]
                rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA
                z[at] += g - rate * w
                n[at] += g * g
        w = weights(z, n)
        used = np.flatnonzero(w.any(axis=1))
        yield pa.record_batch({"place": used, "weights": pa.FixedSizeListArray.from_arrays(pa.array(w[used].ravel()), len(names)).cast(pa.list_(pa.float64()))})

    fields = ", ".join(f"{n} long" for n in ["doc_id", *names])
    found = (rows.mapInArrow(read, f"{fields}, features array<int>").repartition(1)
             .mapInArrow(train, "place long, weights array<double>").toArrow())
    return {"places": found["place"].to_numpy(),
            "weights": np.array(found["weights"].to_pylist(), dtype=np.float64).reshape(-1, len(names))}


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, n_words, scores): each label's probability for every row of docs; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    width = model["weights"].shape[1]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((PLACES, width))
        weights[shared.value["places"]] = shared.value["weights"]
        known = weights.any(axis=1)
        for part, raw, begins in text_slices(batches):
            places, text = _features(raw, begins)
            hit = known[places]
            pairs = np.unique(text[hit] * PLACES + places[hit])
            total = np.column_stack([np.bincount(pairs // PLACES, weights[pairs % PLACES, k], len(begins) - 1) for k in range(width)])
            scores = _sigmoid(total + weights[0])
            ends = np.arange(len(begins), dtype=np.int32) * width
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": np.diff(Words(raw, begins).first).astype(np.int64),
                                   "scores": pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.ravel()))})

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, n_words long, scores array<double>")
