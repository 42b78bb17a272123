"""Whitening, exact search and hash trees against plain numpy and Python versions."""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pytest

from lifeboat.llm import exact_search, manifest_tree, whitening
from lifeboat.llm.singular import bidiagonalise, leading_directions, singular_values


def write_embeddings(spark, folder, vectors):
    """An embeddings table; ids count from 0."""
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def some_vectors(count, size, seed=3):
    """Correlated vectors with a third of them equal, and odd ones first."""
    rng = np.random.default_rng(seed)
    rows = (rng.normal(size=(count, size)) @ rng.normal(size=(size, size))).astype(np.float32).tolist()
    rows[::3] = [rows[0]] * len(rows[::3])
    return [None, [None] * size, [float("nan")] * size, [1.0] * (size - 1) + [float("inf")]] + rows


def usable(vectors, scale, offset=0):
    return {i: [math.floor(scale * c) + offset for c in v] for i, v in enumerate(vectors)
            if v is not None and all(c is not None and math.isfinite(c) for c in v)}


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3, 2, 2, 0, 0]), np.ones((5, 5)), np.zeros((3, 3)), np.array([[2.0]]),
    np.triu(np.arange(1.0, 50).reshape(7, 7) % 5), np.linalg.qr(np.random.default_rng(1).normal(size=(90, 40)))[1]])
def test_singular_vectors(matrix):
    values, v = leading_directions(matrix, len(matrix))
    expected = np.linalg.svd(matrix)[1][:len(values)]
    assert len(values) == np.linalg.matrix_rank(matrix)
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.allclose(v.T @ v, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ matrix @ v, v * values ** 2, atol=1e-11 * max(1, values.max(initial=0) ** 2))


def test_small_singular_values_keep_their_digits():
    diagonal, above = 10.0 ** -np.arange(0, 60, 6.0), 10.0 ** -np.arange(1, 55, 6.0)
    values = singular_values(diagonal, above)
    assert np.isclose(np.log(values).sum(), np.log(diagonal).sum(), rtol=1e-13)   # the determinant
    rebuilt = bidiagonalise(np.diag(diagonal) + np.diag(above, 1))
    assert np.allclose(np.abs(rebuilt[0]), diagonal, rtol=1e-12)


@pytest.mark.parametrize("block", [1 << 16, 8])
def test_whitening(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_VECTORS", block)
    monkeypatch.setattr(whitening, "STACK", 4)
    vectors = some_vectors(240, 20)
    rows = whitening.whitened_embeddings(spark, write_embeddings(spark, tmp_path, vectors)).collect()
    x = usable(vectors, 64, 1_000_000)
    distinct = np.array(sorted(set(map(tuple, x.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(rows) == 16 * len(x) and {r.n for r in rows} == {n} and len({r.identity_error for r in rows}) == 1
    assert rows[0].identity_error < 1e-9
    signs = {}
    for r in rows:
        j = r.component - 1
        expected = (np.array(x[r.vec_id]) - sums / n) @ axes[:, j] / math.sqrt(values[j])
        signs.setdefault(j, np.sign(expected * r.whitened))
        assert abs(r.whitened - signs[j] * expected) < 1e-7
        assert abs(r.explained / (values[j] / values.sum()) - 1) < 1e-9
        assert r.deviation == sum((n * c - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums))


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, tmp_path, vectors):
    assert whitening.whitened_embeddings(spark, write_embeddings(spark, tmp_path, vectors)).count() == 0


def test_whitening_leaves_out_rare_lengths_and_flat_directions(spark, tmp_path):
    vectors = [[1.0, 2.0, 0.0], [2.0, 1.0, 0.0], [5.0, 5.0, 0.0], [1.0]]
    rows = whitening.whitened_embeddings(spark, write_embeddings(spark, tmp_path, vectors)).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(3) for c in (1, 2)]


def brute_matches(vectors, k):
    x = usable(vectors, 256)
    found = []
    for query in x:
        if query % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(x[query], x[i])), i) for i in x if i != query)[:k]
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]
    return sorted(found)


@pytest.mark.parametrize("block, scale", [(1 << 22, 1), (160, 1), (160, 2.0 ** 20)])
def test_exact_search(spark, tmp_path, monkeypatch, block, scale):
    """Also with many shards, and with numbers whose products a double can't hold."""
    monkeypatch.setattr(exact_search, "BLOCK_NUMBERS", block)
    monkeypatch.setattr(exact_search, "COLUMNS", 7)
    vectors = [v and [c and c * scale for c in v] for v in some_vectors(220, 4)]
    found = exact_search.nearest_embeddings(spark, write_embeddings(spark, tmp_path, vectors))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_matches(vectors, 5)


@pytest.mark.parametrize("vectors, count", [([], 0), ([None], 0), ([[1.0]], 0), ([[1.0], [2.0], [1.0, 2.0]], 1), ([[]] * 3, 2)])
def test_exact_search_of_few(spark, tmp_path, vectors, count):
    assert exact_search.nearest_embeddings(spark, write_embeddings(spark, tmp_path, vectors)).count() == count


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and for every one what stands before and after it at each level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in members[i]:
                    paths[leaf].append((nodes[pair[0]] if i > pair[0] else "", nodes[pair[-1]] if i < pair[-1] else ""))
        nodes, members = [digest(*[nodes[i] for i in p]) for p in pairs], [sum((members[i] for i in p), []) for p in pairs]
    return nodes[0], paths


def leaf_of(doc):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in
                    (doc["doc_id"], doc["source"], doc["lang"], doc["n_chars"], doc["text"])])


def brute_proofs(docs):
    langs = sorted({d["lang"] for d in docs}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((d for d in docs if d["lang"] == lang), key=lambda d: (d["doc_id"] is not None, d["doc_id"] or 0, leaf_of(d)))
        trees.append((own, *tree([leaf_of(d) for d in own])))
    root, above = tree([t[1] for t in trees])
    out = []
    for (own, subroot, paths), rest in zip(trees, above):
        for doc, path in zip(own, paths):
            seen = dict(doc)
            if doc["n_chars"] is not None and doc["doc_id"] is not None and zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 0:
                seen["n_chars"] += 1
            folded = leaf_of(seen)
            for before, after in path + rest:
                folded = digest(before, folded, after)
            out.append((doc["doc_id"], leaf_of(doc), subroot, root, digest(*[b + a for b, a in path + rest]), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [1, 2, 12])
@pytest.mark.parametrize("count", [0, 1, 2, 90])
def test_hash_tree(spark, tmp_path, monkeypatch, height, count):
    monkeypatch.setattr(manifest_tree, "HEIGHT", height)
    langs = ["en", "en", "en", None, "de", "", "ünbekannt"]
    docs = [{"doc_id": i, "text": [None, "", "é text", "x" * 900][i % 4], "lang": langs[i * i % 7], "source": "web",
             "n_chars": None if i % 5 == 0 else i, "size": 3} for i in range(count)]
    if count > 2:
        docs += [docs[5], docs[5], docs[6] | {"text": "of the same id"}, docs[7] | {"doc_id": None}]
    spark.createDataFrame([tuple(d.values()) for d in docs],
                          "doc_id long, text string, lang string, source string, n_chars long, size int"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest_tree.document_proofs(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == (brute_proofs(docs) if docs else [])
