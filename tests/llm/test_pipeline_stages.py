"""Each stage of the corpus pipeline over odd documents, with columns named like those used inside."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp
from tests.llm.odd_rows import no_documents, odd_documents

FILTERS = [cp.good_documents, cp.distinct_documents, cp.without_repeated_passages, cp.without_benchmark_passages]
INNER = ("_text", "_row_key", "row_key", "kept", "n_removed", "key", "score", "id")


def with_lengths(docs):
    return docs.select("*", F.length("text").cast("long").alias("n_chars"), *[F.lit(f"own {c}").alias(c) for c in INNER])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels and a benchmark item, made up for the test: good documents are long, and the item is a passage of document 7."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = odd_documents(spark)
    labels = docs.where("doc_id < 100").groupBy("doc_id").agg((F.max(F.length("text")) > 150).cast("int").alias("quality"))
    labels.write.parquet(f"{folder}/labels.parquet")
    passage = docs.where("doc_id = 7").select(F.lit("item").alias("item_id"), F.substring_index("text", " ", 12).alias("text"))
    passage.write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage", FILTERS)
def test_a_stage_changes_nothing_but_texts_and_their_lengths(spark, tables, stage):
    docs = with_lengths(odd_documents(spark))
    out = stage(spark, docs, tables)
    assert out.dtypes == docs.dtypes
    given, found = (Counter(tuple(r) for r in rows.collect()) for rows in (docs, out))
    assert found
    if stage is cp.without_repeated_passages:
        assert sum(found.values()) == sum(given.values())
        names = docs.columns
        rest = lambda rows: Counter(tuple(v for c, v in zip(names, r) if c not in ("text", "n_chars")) for r in rows.elements())
        assert rest(found) == rest(given)
        text, length = names.index("text"), names.index("n_chars")
        assert all(r[length] == (None if r[text] is None else len(r[text])) for r in found)
    else:
        assert found <= given
        ids = {r[0] for r in found}
        assert stage is not cp.without_benchmark_passages or (7 not in ids and {300, 301, 304} <= ids)
    assert stage(spark, with_lengths(no_documents(spark)), tables).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark, tables):
    docs = spark.createDataFrame([(i, "one and the same text") for i in (3, 2, 2, None)] + [(9, None), (8, "")], "doc_id BIGINT, text STRING")
    assert sorted(tuple(r) for r in cp.distinct_documents(spark, docs, tables).collect()) == [(2, "one and the same text"), (8, "")]
