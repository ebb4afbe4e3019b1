"""Token counts, clustering and whitening against plain versions, odd rows included."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hapstats.llm import centroids, jobs, token_counts, whitening

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, row string"


def library_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(odd, docs_of, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    special = "before<|endoftext|>after <|endoftext|> I'm  DON'T\n\n x  y  z \x1c \x85 q́ é ΟΣ İ 12345"
    docs = odd.unionByName(docs_of([special, "  leading", "trailing \n", "a ̈b\t\tc", "\x00\x0b"]))
    library = Tokenizer.from_file(path)
    rows = token_counts.token_counts(docs, path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_bytes, r.n_tokens) == (len((r.row.text or "").encode()), library_count(library, r.row.text)), r.row.text


def test_worker_tables_forget_but_stay_right(monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    lengths = token_counts.TokenLengths(tokenizer, {b"the": 1})
    words = [b"the", b"unbelievable", b"qqxzt", b"a", b"zzkqj", b"longish" * 20, b"qqxzt"]
    assert [lengths[w] for w in words] == [library_count(tokenizer, w.decode()) for w in words]
    assert len(lengths) <= 4 and lengths[b"the"] == 1


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with ties and copies, and every kind of unusable one."""
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((6, 8))[rng.integers(0, 6, 400)] + 0.2 * rng.standard_normal((400, 8))).astype(np.float32)
    points[50:90] = points[7]
    rows = [(i, p, 1, "c", "r") for i, p in enumerate(points.tolist())]
    bad = [None, [], [1.0] * 7, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    return spark.createDataFrame([*rows, rows[3], *((1000 + i, v, None, None, None) for i, v in enumerate(bad))], VECTORS)


def usable(df):
    rows = [r for r in df.collect() if r.embedding and len(r.embedding) == 8 and None not in r.embedding and np.isfinite(r.embedding).all()]
    return [r.vec_id for r in rows], np.floor(64 * np.array([r.embedding for r in rows], float)).astype(np.int64)


def plain_k_means(ids, x, k, rounds):
    def nearest():
        d = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        return d.argmin(axis=1), d.min(axis=1)

    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    c = x[order[:k]].copy()
    for _ in range(rounds):
        a, _ = nearest()
        for j in set(a.tolist()):
            c[j] = [sum(col) // int((a == j).sum()) for col in x[a == j].T.tolist()]
    return *nearest(), c


def test_clusters_equal_plain_k_means(vectors):
    ids, x = usable(vectors)
    cluster, distance, c = plain_k_means(ids, x, 16, 3)
    by_hash = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    got = centroids.k_means(vectors, by_hash, dims=8).collect()
    names = [hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for v in c.tolist()]
    expected = [(i, j, d, distance[cluster == j].sum(), distance.sum(), names[j]) for i, j, d in zip(ids, cluster, distance)]
    assert sorted((r.row.vec_id, *r[1:]) for r in got) == sorted(expected)


def test_loosened_bounds_hold_and_beat_full_drift():
    rng = np.random.default_rng(5)
    old = rng.integers(-200, 200, (8, 6))
    new = old + rng.integers(-20, 20, old.shape)
    new[2] = old[2]
    x = old[rng.integers(0, 8, 4000)] + rng.integers(-40, 40, (4000, 6))
    distance = np.sqrt(((x[:, None] - old[None]) ** 2).sum(axis=2))
    own = distance.argmin(axis=1)
    radius = np.array([distance[own == i, i].max(initial=0) for i in range(8)])
    loss = centroids.loosening(old, new, radius)
    shrunk = distance - np.sqrt(((x[:, None] - new[None]) ** 2).sum(axis=2))
    assert (shrunk <= loss[own] + 1e-6).all()
    drift = np.sqrt(((new - old) ** 2).sum(axis=1))
    assert (loss <= drift + 1e-9).all() and loss.sum() < 0.9 * 8 * drift.sum()


def test_bounds_spare_scans_without_changing_clusters():
    rng = np.random.default_rng(6)
    old = rng.integers(-300, 300, (5, 4))
    x = old[rng.integers(0, 5, 2000)] + rng.integers(-30, 30, (2000, 4))
    cluster, distance, lower, scanned = centroids.assign(x, old, np.full(2000, -1), np.zeros(2000))
    assert scanned.all()
    new = old + rng.integers(-5, 5, old.shape)
    radius = np.array([np.sqrt(distance[cluster == i].max(initial=0)) for i in range(5)])
    drops = centroids.loosening(old, new, radius)
    np.fill_diagonal(drops, 0)
    again, _, _, scanned = centroids.assign(x, new, cluster, lower - drops.max(axis=1)[cluster])
    assert scanned.mean() < 0.5
    assert (again == ((x[:, None] - new[None]) ** 2).sum(axis=2).argmin(axis=1)).all()


@pytest.mark.parametrize("kind", ["random", "identity", "repeated", "diagonal", "low rank"])
def test_components_equal_the_library_solver(kind):
    rng = np.random.default_rng(7)
    b = rng.standard_normal((30, 12))
    a = {"random": b.T @ b, "identity": np.eye(12), "repeated": np.kron(np.eye(4), np.ones((3, 3)) + np.eye(3)),
         "diagonal": np.diag(np.arange(12.0)), "low rank": b[:5].T @ b[:5]}[kind]
    values, vectors = whitening.principal_components(a, 9)
    expected = np.linalg.eigvalsh(a)[::-1][:len(values)]
    assert len(values) == (5 if kind == "low rank" else 9)
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-9)


def test_whitened_vectors_equal_plain_version(vectors):
    ids, x = usable(vectors)
    points = np.unique(x, axis=0)
    n, sums = len(points), points.sum(axis=0)
    spread = (points - sums / n).T @ (points - sums / n) / n
    e, v = np.linalg.eigh(spread)
    e, v = e[::-1][:5], v[:, ::-1][:, :5]
    model = whitening.fit(vectors, dims=8, components=5)
    got = {(r.row.vec_id, r.deviation): r.whitened for r in whitening.whiten(vectors, model).collect()}
    assert model.n == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, e / np.trace(spread))
    for i, p in zip(ids, x):
        expected = (p - sums / n) @ v / np.sqrt(e)
        assert np.allclose(np.abs(got[i, int(((n * p - sums) ** 2).sum())]), np.abs(expected), atol=1e-8)
    assert whitening.whiten(vectors, model).count() == len(ids)


def test_empty_and_constant_tables(spark, vectors, docs_of):
    none = vectors.limit(0)
    assert centroids.k_means(none, F.col("vec_id"), dims=8).count() == 0
    assert whitening.whiten(none, whitening.fit(none, dims=8)).count() == 0
    same = spark.createDataFrame([(i, [1.0] * 8, 1, "c", "r") for i in range(3)], VECTORS)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same, dims=8)).collect()] == [[]] * 3
    assert {r.cluster for r in centroids.k_means(same, F.col("vec_id"), dims=8).collect()} == {0}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_counts.token_counts(docs_of(["x"]).limit(0), path).count() == 0


def test_registered_columns(spark, sf0_001_dir):
    counts = jobs.document_token_counts(spark, sf0_001_dir)
    assert counts.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    clusters = jobs.embedding_clusters(spark, sf0_001_dir)
    assert clusters.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    white = jobs.whitened_embeddings(spark, sf0_001_dir)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.count() == 16 * clusters.count()
    assert dict(white.dtypes)["component"] == "int" and white.first().identity_error < 1e-4
