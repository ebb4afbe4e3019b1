"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed three-byte sequences of its letters, weighted by
TF-IDF and scaled to length one.  The documents of each language are clustered,
and a new text takes the language of the centroid with the highest cosine.  A text
farther from its centroid than nearly all training documents were is marked as
rejected, but keeps its nearest language.

Document frequencies cover all training documents.  Centroids are fitted on at
most ``SAMPLE_PER_LANGUAGE`` documents per language, chosen by the hash of their id.
Null texts and texts without letters get ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hapstats.llm.words import as_bytes, blocks

BUCKETS = 4096
SAMPLE_PER_LANGUAGE = 640
SAMPLE_SHARES = 64
CENTROIDS = 4
BLOCK_ROWS = 512
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Byte map: letters in lower case, bytes of wide characters as they are, all else a blank."""
    table = np.full(256, 32, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for a, b in ((65, 97), (97, 97)):
        table[a:a + 26] = np.arange(b, b + 26)
    return table


LETTERS = _letters()


def counts(texts: pa.Array) -> np.ndarray:
    """Occurrences of each hashed three-byte sequence, one row per text."""
    data, offsets = as_bytes(texts)
    n, code = len(offsets) - 1, LETTERS[data].astype(np.uint32)
    if len(code) < 3:
        return np.zeros((n, BUCKETS), np.float32)
    code = code[:-2] << 16 | code[1:-1] << 8 | code[2:]
    text = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))[:-2]
    ends = offsets[1:][text]
    inside = (np.arange(len(code)) + 3 <= ends) & ((code & 0xFF00) != 32 << 8)
    bucket = (code * np.uint32(2654435761)) >> np.uint32(20)
    return np.bincount(text[inside] * BUCKETS + bucket[inside], minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)


def vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without letters has the zero vector."""
    v = np.log1p(counts(texts)) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def document_frequency(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts that hold each bucket, and of all texts."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for a, b in blocks(texts, rows=BLOCK_ROWS):
                total[:BUCKETS] += (counts(texts.slice(a, b - a)) > 0).sum(axis=0)
                total[BUCKETS] += b - a
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS + 1), "docs": total})

    rows = docs.select("text").mapInArrow(partial, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
    total = np.zeros(BUCKETS + 1, np.int64)
    total[rows["bucket"]] = rows["docs"]
    return total[:BUCKETS], int(total[BUCKETS])


def cluster(v: np.ndarray, k: int = CENTROIDS, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by k-means on the sphere.

    It starts from vectors spread evenly by their likeness to the mean.  A cluster
    with under a quarter of its even share is left out: mislabelled documents must not
    earn a centroid of their own.
    """
    k = min(k, len(v))
    by_likeness = np.argsort(v @ v.mean(axis=0), kind="stable")
    centers = v[by_likeness[(2 * np.arange(k) + 1) * len(v) // (2 * k)]]
    for _ in range(rounds):
        centers = centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
        nearest = np.argmax(v @ centers.T, axis=1)
        centers = np.stack([v[nearest == i].mean(axis=0) if np.any(nearest == i) else c for i, c in enumerate(centers)])
    centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
    members = np.bincount(np.argmax(v @ centers.T, axis=1), minlength=len(centers))
    return centers[4 * k * members >= len(v)]


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reach: np.ndarray      # lowest cosine that each centroid accepts

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and rejection of each text."""
        known = np.array([has_letter(t.as_py()) for t in texts], bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        near = vectors(texts, self.idf) @ self.centroids.T
        best = np.argmax(near, axis=1)
        score = np.where(known, np.clip(near[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score, ~known | (score < self.reach[best])


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on documents with a text and a non-null ``lang``."""
    docs = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    frequency, total = document_frequency(docs)
    idf = np.log((1 + total) / (1 + frequency)).astype(np.float32) + 1
    # Each language's sample comes from many shares of its ids in equal parts, so no task ranks a whole language.
    order = F.xxhash64("doc_id")
    first = Window.partitionBy("lang", F.pmod(order, F.lit(SAMPLE_SHARES))).orderBy(order, "doc_id")
    chosen = (docs.select("doc_id", "lang").withColumn("n", F.row_number().over(first))
              .filter(F.col("n") <= -(-per_language // SAMPLE_SHARES)))

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(rows.sort_values("doc_id")["text"], pa.string())
        v = np.concatenate([vectors(texts.slice(a, b - a), idf) for a, b in blocks(texts, rows=BLOCK_ROWS)])
        v = v[v.any(axis=1)]
        centers = cluster(v) if len(v) else np.zeros((0, BUCKETS), np.float32)
        near = v @ centers.T
        own = [near[np.argmax(near, axis=1) == i, i] for i in range(len(centers))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.tolist() for c in centers],
                             "reach": [float(np.quantile(x, 0.01)) if len(x) else 1.0 for x in own]})

    sample = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    fitted = (sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, reach double")
              .toPandas().sort_values(["lang", "reach"]))
    return LanguageModel(idf, np.array(fitted["centroid"].tolist(), np.float32).reshape(-1, BUCKETS),
                         fitted["lang"].tolist(), fitted["reach"].to_numpy(np.float64))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every document with all its columns in ``row``, and ``lang_pred``, ``score`` and ``rejected``."""
    @F.arrow_udf("struct<lang_pred:string,score:double,rejected:boolean>")
    def language(texts: pa.Array) -> pa.Array:
        parts = [model.predict(texts.slice(a, b - a)) for a, b in blocks(texts, rows=BLOCK_ROWS)]
        return pa.StructArray.from_arrays(
            [pa.array([x for p in parts for x in p[0]], pa.string()),
             pa.array(np.concatenate([p[1] for p in parts] or [np.zeros(0)])),
             pa.array(np.concatenate([p[2] for p in parts] or [np.zeros(0, bool)]))], names=["lang_pred", "score", "rejected"])

    return docs.select(F.struct("*").alias("row"), language.asNondeterministic()(F.col(text)).alias("l")).select("row", "l.*")
