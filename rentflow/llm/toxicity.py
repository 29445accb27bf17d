"""Toxicity scores: sparse logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.labelled import fit_and_score
from rentflow.llm.words import BYTE_CODES, Words, hash_runs, mix
from rentflow.sources.tables import read_table

THRESHOLD = 0.7
SAMPLE_ROWS = 8_000
BUCKETS = 1 << 20
EPOCHS = 5
# Features of fewer documents are not learned.
LEAST_DOCS = 3
# Leading bytes of a word that stand for its inflected forms.
STEM_BYTES = (4, 6)
# Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 8.0, 0.0

_OUTSIDE = np.ones(256, dtype=bool)
_OUTSIDE[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _features(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words, word pairs and pairs over a skipped word of lower-cased texts, and whose they are.

    Words also count by their stems, so that inflected forms share a weight.
    """
    words = Words([d.lower() for d in docs], _OUTSIDE)
    h, owner = words.hashes(), words.owner()
    found, whose = [h], [owner]
    for n in STEM_BYTES:
        found.append(hash_runs(BYTE_CODES[words.data], words.starts, np.minimum(words.starts + n, words.ends)) ^ np.uint64(n))
        whose.append(owner)
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(h[:-gap] * np.uint64(factor) + h[gap:])[same])
        whose.append(owner[gap:][same])
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(whose)


def _fit(docs: list[bytes], y: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, buckets and weights by FTRL-proximal steps: each weight has its own rate, and small ones stay zero."""
    rows = []
    for first in range(0, len(docs), 256):
        few = docs[first : first + 256]
        at, owner = _features(few)
        keys = np.unique(owner * BUCKETS + at)
        rows += np.split((keys % BUCKETS).astype(np.int32), np.searchsorted(keys, np.arange(1, len(few)) * BUCKETS))
    seen = np.zeros(BUCKETS, dtype=np.int32)
    for at in rows:
        seen[at] += 1
    rows = [at[seen[at] >= LEAST_DOCS] for at in rows]
    z, n, bias, bias_n = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 1.0
    order = np.random.default_rng(1)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) > L1, (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(ni)) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at = rows[i]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            g = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - y[i]
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / ALPHA * w
            n[at] = ni + g * g
            bias_n += g * g
            bias -= ALPHA * g / np.sqrt(bias_n)
    w = weights(z, n)
    at = np.flatnonzero(w)
    return bias, at, w[at]


def _score(model: tuple[float, np.ndarray, np.ndarray], docs: list[bytes]) -> np.ndarray:
    bias, at, weights = model
    dense = np.zeros(BUCKETS)
    dense[at] = weights
    found, owner = _features(docs)
    used = dense[found] != 0
    keys = np.unique(owner[used] * BUCKETS + found[used])  # a feature counts once, however often it occurs
    total = bias + np.bincount(keys // BUCKETS, weights=dense[keys % BUCKETS], minlength=len(docs))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(row, held_out, score) for every row of ``docs`` (doc_id, text): how likely its whole text is toxic.

    Learns from ``labels`` (doc_id, toxic) of at most ``sample_rows`` documents; see ``fit_and_score``.  A
    null or empty text scores by the bias alone.  Repeated rows are scored alike; a null doc_id is never
    learned from; an empty table gives no rows.
    """
    return fit_and_score(docs, labels, "toxic", _fit, _score, sample_rows)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches the threshold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return scores.select("row.doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
