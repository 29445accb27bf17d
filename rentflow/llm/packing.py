"""Packing of tokenized documents into fixed-length training sequences with balanced attention cost."""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rentflow.llm.words import Words, chunks, texts
from rentflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_OF_DOCUMENT = 2
# A layer's attention scores cost as much as its matrix products at six times this many tokens.
HIDDEN_SIZE = 1024
# Tokens that are packed together: enough for little cutting, few enough for a task's memory.
POOL_TOKENS = 1 << 20

PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"
)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) != "'"]] = True


def _letter_edges(data: np.ndarray) -> np.ndarray:
    """Offsets between an ASCII letter and an ASCII mark, where the tokenizer always ends a word.

    Apostrophes are left alone, as they belong to contractions.
    """
    letter, mark = _LETTER[data], _MARK[data]
    return np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1


class CachedTokenizer:
    """Token ids of texts, asking the tokenizer once for each distinct word.

    The tokenizer splits at white space and between letters and marks before it merges, so a text's ids
    are those of its words in a row.
    """

    MOST_WORDS = 1_500_000

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids, self.begins, self.used = np.zeros(1 << 16, dtype=np.uint32), np.zeros(1 << 16, dtype=np.int64), 0

    def _word_ids(self, word: str) -> list[int]:
        if not (word.isascii() and word.isalpha()):
            word = self.tokenizer.normalizer.normalize_str(word)
            parts = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        else:
            parts = [word]
        return [t.id for p in parts for t in self.tokenizer.model.tokenize(p)]

    def _learn(self, keys: list[int], words: list[str]) -> None:
        ids, n = [self._word_ids(w) for w in words], len(self.place)
        flat = np.fromiter((i for x in ids for i in x), dtype=np.uint32)
        ends = self.used + np.cumsum([len(x) for x in ids])
        while len(self.ids) < self.used + len(flat):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.begins) < n + len(keys) + 1:
            self.begins = np.concatenate([self.begins, np.zeros_like(self.begins)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.begins[n + 1 : n + 1 + len(keys)] = ends
        self.used += len(flat)
        self.place.update(zip(keys, range(n, n + len(keys)), strict=True))

    def encode(self, docs: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, which is valid UTF-8."""
        if any(s in d for d in docs for s in self.special):  # matched before any splitting
            own = [any(s in d for s in self.special) for d in docs]
            rest = iter(self.encode([d for d, o in zip(docs, own, strict=True) if not o]))
            whole = lambda d: np.array(self.tokenizer.encode(d.decode(), add_special_tokens=False).ids, dtype=np.uint32)
            return [whole(d) if o else next(rest) for d, o in zip(docs, own, strict=True)]
        words = Words([d.lower() for d in docs], cuts=_letter_edges)  # only A-Z; the tokenizer lowers the rest
        distinct, sample, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.place) + len(keys) > self.MOST_WORDS:
            self._forget()
        new = [i for i, k in enumerate(keys) if k not in self.place]
        if new:
            raw, at = words.data.tobytes(), sample[new]
            spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
            self._learn([keys[i] for i in new], [raw[s:e].decode() for s, e in spans])
        place = np.fromiter(map(self.place.__getitem__, keys), dtype=np.int64, count=len(keys))[back]
        begins, lengths = self.begins[place], self.begins[place + 1] - self.begins[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)]
        return np.split(flat, ends[words.first[1:-1]]) if docs else []


_tokenizers: dict[int, CachedTokenizer] = {}


def _tokenizer(definition: str) -> CachedTokenizer:
    """One per worker process, which keeps its words from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers[key] = CachedTokenizer(definition)
    return _tokenizers[key]


def attention_cost(length: float) -> float:
    """Linear plus quadratic cost of a document of ``length`` tokens that attends to itself only."""
    return length + length * length / (6 * HIDDEN_SIZE)


def assign(lengths: list[int], room: list[int]) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int]]]:
    """Places documents into sequences with ``room`` tokens each, longest document first.

    A document goes whole to the sequence of least cost that has room for it.  One that fits nowhere is
    cut: its start fills the sequence with most room and the rest waits its turn again.  Returns pieces
    (document, start, length, sequence, offset), and what is left when all sequences are full, as
    (document, start, length).
    """
    free, cost, room_of = np.array(room, dtype=np.int64), np.zeros(len(room)), list(room)
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    pieces = []
    while waiting and len(free):
        n, doc, start = heapq.heappop(waiting)
        n = -n
        to = int(np.where(free >= n, cost, np.inf).argmin())
        if free[to] < n:
            to = int(free.argmax())
            if not free[to]:
                heapq.heappush(waiting, (-n, doc, start))
                break
        part = min(n, int(free[to]))
        pieces.append((doc, start, part, to, room_of[to] - int(free[to])))
        free[to] -= part
        cost[to] += attention_cost(part)
        if part < n:
            heapq.heappush(waiting, (part - n, doc, start + part))
    return pieces, [(doc, start, -n) for n, doc, start in waiting]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenizes ``docs`` (doc_id, text) and packs all their tokens into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer definition, which is read here and sent to the tasks.  Each
    document ends with id 2.  Returns a row for each piece: its document, the document's tokens before
    it, its length and checksum, the document's tokens in all, its sequence and its place there.

    Every task packs the documents it reads, in pools of about a million tokens, so nothing is shuffled.
    What is over at the end of a pool joins the next; the last tokens of a task fill sequences whose
    lengths are powers of two, so that no sequence needs padding.

    A null or empty text is a document with the end token only.  Repeated rows are packed as often as
    they occur; a null doc_id stays null.  Other columns are ignored, and an empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, n_sequences = _tokenizer(definition.value), TaskContext.get().partitionId() << 32
        pool: list[tuple] = []  # (doc_id, start, ids from there, tokens of the document)

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal pool, n_sequences
            full, rest = divmod(sum(len(p[2]) for p in pool), capacity)
            room = [capacity] * full + [1 << b for b in reversed(range(capacity.bit_length())) if last and rest >> b & 1]
            pieces, left = assign([len(p[2]) for p in pool], room)
            rows = [
                (pool[d][0], pool[d][1] + s, n, zlib.crc32(pool[d][2][s : s + n]), pool[d][3], n_sequences + to, offset)
                for d, s, n, to, offset in pieces
            ]
            pool = [(pool[d][0], pool[d][1] + s, pool[d][2][s : s + n].copy(), pool[d][3]) for d, s, n in left]
            n_sequences += len(room)
            names = [c.split()[0] for c in PIECES_SCHEMA.split(", ")]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        size = 0
        for batch in batches:
            for part in chunks(batch, "text"):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts(part, "text")), strict=True):
                    ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    pool.append((doc_id, 0, ids, len(ids)))
                    size += len(ids)
                if size >= POOL_TOKENS:
                    yield packed(last=False)
                    size = sum(len(p[2]) for p in pool)
        if pool:
            yield packed(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES_SCHEMA)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed for training; ``tokenizer_dir`` defaults to the TOKENIZER_DIR variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
