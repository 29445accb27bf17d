"""Classifiers on held-out rows, vector search against brute force, and page text from small made-up sites."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentflow.llm.html_text import extract_main_text
from rentflow.llm.neighbours import nearest_neighbours
from rentflow.llm.quality import score_quality
from rentflow.llm.toxicity import score_toxicity
from tests.llm.odd_rows import no_documents, odd_documents

SCALE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize(("score", "label", "limit", "right"), [(score_quality, "quality", 0.5, 0.98), (score_toxicity, "toxic", 0.7, 0.95)])
def test_held_out_documents_are_classified(spark, score, label, limit, right):
    docs, labels = (spark.read.parquet(f"{SCALE}/{t}.parquet") for t in ("documents", "labels"))
    scores = score(docs, labels).where("held_out").select("row.doc_id", "score")
    share = scores.join(labels, "doc_id").select(F.avg(((F.col("score") >= limit) == (F.col(label) == 1)).cast("int"))).first()[0]
    assert share >= right


@pytest.mark.parametrize(("score", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_odd_texts_get_a_score(spark, score, label):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (300, None), (301, 1)], f"doc_id BIGINT, {label} INT")
    assert score(docs, labels).where("score between 0 and 1").count() == docs.count()
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}
    assert score(no_documents(spark), labels).count() == 0


def test_neighbours_are_mostly_the_true_ones(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(1500, 16)), 3)
    x[700:720] = x[700]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0]), (None, [1.0] * 16), rows[40]]
    vectors = spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    x, right = x.astype(np.float32).astype(np.float64), 0
    assert len(found) == 75 * 20
    for first in range(0, len(found), 20):
        some = found[first : first + 20]
        query = some[0].query_id
        scores = x @ x[query]
        assert [r["rank"] for r in some] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in some] == sorted((-r.score, r.vec_id) for r in some)
        assert len({r.score for r in some if 700 <= r.vec_id < 720 and r.vec_id != query}) <= 1  # equal vectors
        assert all(r.vec_id != query and abs(r.score - scores[r.vec_id]) < 1e-9 for r in some)
        scores[query] = -np.inf
        right += len({r.vec_id for r in some} & set(np.lexsort((np.arange(1500), -scores))[:20].tolist()))
    assert right >= 0.9 * len(found)


def test_main_text_is_what_varies_between_the_pages_of_a_host(spark):
    page = """<!DOCTYPE html><html><head><title>T{0}</title><script>var a="</p><p>no";</script></head><body><div class=top>Our site</div>
    <nav><a href=/{0}>Menu {0}</a></nav><div><h1>Head &amp; {0}</h1><p>First <b>pa</b>rt {0}<br><p title="a>b">Second
    part{0}<div class="cookie-notice">We use {0}</div><ul><li>one<li>two {0}</ul></div><!-- <p>off</p> --><footer>&copy; {0}</footer>"""
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(4)]
    rows += [(10, "https://b.example/", "<p>Only &eacute; page"), (11, None, None), (12, "x", ""), (13, "y", "plain < text"), rows[0]]
    found = [tuple(r) for r in extract_main_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()]
    texts = {i: t for i, _, t in found}
    assert len(found) == len(rows)
    assert all(texts[i] == f"Head & {i} First part {i} Second part{i} one two {i}" for i in range(4))
    assert (texts[10], texts[11], texts[12], texts[13]) == ("Only é page", "", "", "plain < text")


def test_main_text_of_rarer_and_deeper_layouts_is_kept(spark):
    page = "<body><div class=top>Our site</div><div class=a><p>Head {0}</p></div>{1}<div class=end>Since 1999</div></body>"
    more = {3: "<div class=b><p>Story 3</p></div>", 4: "<div class=b><p>Story 4</p></div>", 5: "<section><p>Other 5</p></section>", 6: f"{'<div>' * 60}Deep 6{'</div>' * 60}"}
    rows = [(i, f"https://a.example/{i}", page.format(i, more.get(i, ""))) for i in range(7)]
    for some in (rows, rows[:5], rows[:3] + rows[5:6], rows[:3] + rows[6:]):
        found = extract_main_text(spark.createDataFrame(some, "page_id BIGINT, url STRING, html STRING")).collect()
        assert {r.page_id: r.text for r in found} == {i: f"Head {i}" + {3: " Story 3", 4: " Story 4", 5: " Other 5", 6: " Deep 6"}.get(i, "") for i, _, _ in some}
