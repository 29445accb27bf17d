"""Quality scores: random-indexing word vectors, pooled per document, and a small neural network."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.labelled import SAMPLE_ROWS, fit_and_score
from rentflow.llm.words import Words
from rentflow.sources.tables import read_table

THRESHOLD = 0.5
BUCKETS = 4096
DIMENSIONS = 32
HIDDEN = 32
# A word that is one of so many tokens before it counts as a repeat.
REPEAT_TOKENS = 3
# Average tokens that are added to each text, so that a few words say little.
PRIOR_TOKENS = 20
EPOCHS = 60

# Space, lower-case and non-ASCII letters, capitals, digits, marks: a token is a run of one kind.
_KIND = np.full(256, 4, dtype=np.int8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_KIND[[*range(0x41, 0x5B)]] = 2
_KIND[[*range(0x30, 0x3A)]] = 3


def _kind_edges(data: np.ndarray) -> np.ndarray:
    kind = _KIND[data]
    return np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1


def _tokens(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each token of some texts, and the index of the first token of each text.

    Words, unlike marks, that repeat one of the tokens just before share a bucket of their own.
    """
    words = Words(docs, cuts=_kind_edges)
    h, again = words.hashes(), np.zeros(len(words.starts), dtype=bool)
    for gap in range(1, REPEAT_TOKENS + 1):
        again[gap:] |= h[gap:] == h[:-gap]
    again &= _KIND[words.data[words.starts]] < 4
    at = (h % np.uint64(BUCKETS - 1)).astype(np.int64)
    at[again] = BUCKETS - 1
    return at, words.first


def _word_vectors(docs: list[bytes], rng: np.random.Generator) -> np.ndarray:
    """A vector for each bucket: its own sparse random index vector plus those of the tokens around it."""
    index = np.zeros((BUCKETS, DIMENSIONS), dtype=np.float32)
    for row in index:
        row[rng.choice(DIMENSIONS, 4, replace=False)] = rng.choice([-1, 1], 4)
    near = np.zeros(BUCKETS * BUCKETS, dtype=np.float32)
    for first in range(0, len(docs), 1024):
        at, begins = _tokens(docs[first : first + 1024])
        owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        for gap in (1, 2):
            same = owner[gap:] == owner[:-gap]
            pairs, n = np.unique((at[:-gap] * BUCKETS + at[gap:])[same], return_counts=True)
            near[pairs] += n
    near = near.reshape(BUCKETS, BUCKETS)
    context = np.log1p(near + near.T) @ index
    vectors = index + context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)
    return vectors - near.sum(axis=0) @ vectors / max(near.sum(), 1)


def _pooled(vectors: np.ndarray, docs: list[bytes]) -> np.ndarray:
    """Mean word vector of each text, drawn towards zero, the vector of an average token, in short texts."""
    at, begins = _tokens(docs)
    out = np.zeros((len(docs), DIMENSIONS), dtype=np.float32)
    full = np.flatnonzero(np.diff(begins))
    if len(full):
        out[full] = np.add.reduceat(vectors[at], begins[full], axis=0) / (np.diff(begins)[full, None] + PRIOR_TOKENS)
    return out


def _logits(model: dict, x: np.ndarray) -> np.ndarray:
    hidden = np.maximum((x - model["mean"]) / model["scale"] @ model["w1"] + model["b1"], 0)
    return hidden @ model["w2"] + model["b2"]


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _fit(docs: list[bytes], y: np.ndarray) -> dict:
    """Word vectors, a network with one hidden layer trained by Adam, and the temperature of its outputs.

    The temperature is the one under which a tenth of the sample, unseen in training, is likeliest.
    """
    rng = np.random.default_rng(1)
    vectors = _word_vectors(docs, rng)
    x = np.concatenate([_pooled(vectors, docs[i : i + 512]) for i in range(0, len(docs), 512)]).astype(np.float64)
    aside = np.arange(len(y)) % 10 == 0
    train = np.flatnonzero(~aside)
    if not 0 < y[train].sum() < len(train):
        train = np.arange(len(y))
    model = {
        "mean": x[train].mean(0), "scale": x[train].std(0) + 1e-3,
        "w1": rng.normal(0, (2 / DIMENSIONS) ** 0.5, (DIMENSIONS, HIDDEN)), "b1": np.zeros(HIDDEN),
        "w2": rng.normal(0, HIDDEN**-0.5, HIDDEN), "b2": np.zeros(1),
    }
    names = ("w1", "b1", "w2", "b2")
    moments, step = {k: (np.zeros_like(model[k]), np.zeros_like(model[k])) for k in names}, 0
    for _ in range(EPOCHS):
        for few in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            inputs = (x[few] - model["mean"]) / model["scale"]
            hidden = np.maximum(inputs @ model["w1"] + model["b1"], 0)
            error = (_probability(hidden @ model["w2"] + model["b2"]) - y[few]) / len(few)
            back = np.outer(error, model["w2"]) * (hidden > 0)
            slopes = {"w1": inputs.T @ back + 1e-4 * model["w1"], "b1": back.sum(0), "w2": hidden.T @ error + 1e-4 * model["w2"], "b2": error.sum(keepdims=True)}
            step += 1
            for k in names:
                m, v = moments[k]
                m += 0.1 * (slopes[k] - m)
                v += 0.001 * (slopes[k] ** 2 - v)
                model[k] = model[k] - 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    logits, truth = _logits(model, x[aside]), y[aside]
    loss = lambda t: np.logaddexp(0, np.where(truth > 0, -1, 1) * logits / t).mean()
    return model | {"vectors": vectors, "temperature": min(np.geomspace(0.5, 10, 60), key=loss)}


def _score(model: dict, docs: list[bytes]) -> np.ndarray:
    return _probability(_logits(model, _pooled(model["vectors"], docs)) / model["temperature"])


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(row, held_out, score) for every row of ``docs`` (doc_id, text): how likely its whole text is of good quality.

    Learns from ``labels`` (doc_id, quality) of at most ``sample_rows`` documents; see ``fit_and_score``.  Null,
    empty and blank texts all get the score of a zero vector.  Repeated rows are scored alike; a null
    doc_id is never learned from; an empty table gives no rows.
    """
    return fit_and_score(docs, labels, "quality", _fit, _score, sample_rows)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it reaches the threshold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scores.select("row.doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
