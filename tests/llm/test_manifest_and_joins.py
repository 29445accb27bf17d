"""The similarity join, the manifest and hard negatives against plain Python versions on small odd tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentflow.llm.manifest import LEAF_COLUMNS, folded_roots, membership_proofs, row_digest
from rentflow.llm.negatives import hard_negatives
from rentflow.llm.overlap import similar_groups
from rentflow.llm.words import Words
from tests.llm.odd_rows import no_documents, odd_documents, ordered


def shingles(text, width):
    words = (text or "").encode().lower().split()
    k = min(width, len(words))
    return frozenset(tuple(words[i : i + k]) for i in range(len(words) - k + 1)) if words else frozenset()


def similar_by_pairs(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return [(doc, len(s), least.get(find(i))) for i, ((doc, _), s) in enumerate(zip(rows, sets, strict=True))]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 50)])
def test_similar_documents_share_a_group(spark, width, percent):
    rng = np.random.default_rng(4)
    base = [f"w{i}" for i in rng.integers(0, 500, 150)]
    near = []  # made-up near copies: a few words differ, so that some pairs are just similar enough and some are not
    for i in range(60):
        words = list(base)
        for at in rng.integers(0, 150, rng.integers(0, 5)):
            words[at] = f"x{i}"
        near.append((1000 + i, " ".join(words)))
    docs = odd_documents(spark, near)
    got = [tuple(r) for r in similar_groups(docs, width, percent).collect()]
    expected = similar_by_pairs([(r.doc_id, r.text) for r in docs.collect()], width, percent)
    assert ordered(got) == ordered(expected)
    assert len({r[2] for r in expected}) < len(expected) - 20
    assert similar_groups(no_documents(spark)).count() == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def test_every_row_has_a_proof_that_only_itself_passes(spark):
    # One source is larger than a leaf partition, one holds a single row, one is null and one has repeated rows.
    sizes = {"big": 4096 + 20, "one": 1, None: 18, "Éa": 300}
    rows = [(i, s, "en", i, f"Text {i}") for s, n in sizes.items() for i in range(n)] + [(7, "Éa", None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING")
    leaves = docs.select("doc_id", "source", row_digest(*map(F.col, LEAF_COLUMNS)).alias("digest"))
    proofs = membership_proofs(leaves).cache()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source = {}
    for r in rows:
        by_source.setdefault(r[1], []).append((r[0], digest("".join(map(field, r)))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([d for _, d in sorted(by_source[s])]) for s in names}
    root = tree([trees[s][-1][0] for s in names])[-1][0]
    got = proofs.collect()
    assert ordered((r.source, r.doc_id, r.digest) for r in got) == ordered((s, *r) for s in names for r in by_source[s])
    assert {(r.source, r.subroot, r.root) for r in got} == {(s, trees[s][-1][0], root) for s in names}
    assert all(trees[r.source][0][r.place] == r.digest for r in got)

    shown = proofs.withColumn("shown", F.when(F.col("doc_id") % 3 == 0, F.sha2("digest", 256)).otherwise(F.col("digest")))
    assert all((r.folded_root == root) == (r.doc_id % 3 != 0) for r in folded_roots(shown, "shown").collect())
    assert membership_proofs(leaves.limit(0)).count() == 0
    alone = membership_proofs(leaves.where("source = 'one'")).first()
    assert alone.proof == "" and alone.root == alone.subroot == alone.digest


def mine(rows, anchors):
    """Compares every anchor with every row."""
    usual = [r for r in rows if r[1] is not None and r[2] is not None and len(r[1]) == 6 and all(v is not None and np.isfinite(v) for v in r[1])]
    ids, labels = (np.array([r[i] for r in usual]) for i in (0, 2))
    x = np.floor(256 * np.array([r[1] for r in usual], dtype=np.float32).astype(float)).astype(np.int64)
    out = []
    for i in np.flatnonzero(np.isin(ids, anchors)):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            hard = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            out += [(ids[i], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(hard, 1)]
    return [tuple(map(int, r)) for r in out]


def test_hard_negatives_equal_a_comparison_with_all_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).tolist(), int(rng.integers(0, 3))) for i in range(900)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(300)]  # one very common vector
    rows += [(2000, [0.0] * 6, 0), (2001, None, 1), (2002, [1.0] * 6, None), (2003, [1.0, None] * 3, 1), (2004, [float("nan")] * 6, 1), (2005, [1.0] * 5, 1), (2006, [3e5] * 6, 2), (2007, [1e30] * 6, 2)]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    found = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 50 == 0).collect()]
    expected = mine(rows[:-1], [r[0] for r in rows if r[0] % 50 == 0])  # the last vector's scores would not fit a long
    assert ordered(found) == ordered(expected) and len(found) > 500
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(df.where("label = 1"), F.lit(True)).count() == 0


def test_long_words_with_equal_polynomials_have_their_own_hashes():
    odd = b"a"
    while len(odd) < 2048:
        odd += odd.translate(bytes.maketrans(b"ab", b"ba"))
    hashes = Words([odd, odd.translate(bytes.maketrans(b"ab", b"ba")), odd]).hashes()
    assert hashes[0] == hashes[2] != hashes[1]
