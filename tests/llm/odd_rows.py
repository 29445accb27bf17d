"""Small document tables, made up for the tests: nulls, empty and very long texts, repeated rows, clashing columns."""

from __future__ import annotations

import random

SCHEMA = "doc_id BIGINT, text STRING, row STRING, fp BIGINT, words STRING"


def odd_documents(spark, extra=()):
    """Documents over a small vocabulary, with columns named like those that the operators use inside."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Éa", "It's", "x,y", "!!"]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = sentence(45)
    found = [(i, sentence(rng.randrange(1, 120))) for i in range(40)]
    found += [(100 + i, f"{sentence(9)}\n{shared}\t{sentence(7)}") for i in range(12)]
    found += [(200 + i, found[3][1]) for i in range(5)]
    found += [(300, None), (301, ""), (302, " \n\t "), (303, "one"), (None, shared), (5, found[5][1]), (5, shared), (304, sentence(30_000))]
    return spark.createDataFrame([(i, t, "r", 1, None) for i, t in [*found, *extra]], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    return sorted(rows, key=repr)
