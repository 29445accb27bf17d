"""The text operators against plain Python versions on small odd tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from rentflow.llm.contamination import drop_contaminated, find_contamination
from rentflow.llm.licenses import NOTICES, find_licenses
from rentflow.llm.packing import TOKENIZER_FILE, assign, pack_documents
from rentflow.llm.repeats import remove_repeats, window_runs
from rentflow.llm.sharding import assign_shards
from rentflow.llm.simhash import keep_one_per_group, near_duplicate_groups
from tests.llm.odd_rows import no_documents, odd_documents, ordered


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize(("window", "crowded_runs"), [(3, 200_000), (20, 200_000), (20, 2)])
def test_repeats_are_removed_after_their_first_copy(spark, window, crowded_runs):
    docs = odd_documents(spark)
    rows = [(-1 if r.doc_id is None else r.doc_id, words(r.text)) for r in docs.collect()]
    first = {}
    for doc, w in rows:
        for at in range(len(w) - window + 1):
            key = tuple(w[at : at + window])
            first[key] = min(first.get(key, (doc, at)), (doc, at))
    expected = []
    for doc, w in rows:
        gone = set()
        for at in range(len(w) - window + 1):
            if first[tuple(w[at : at + window])] < (doc, at):
                gone.update(range(at, at + window))
        expected.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = remove_repeats(docs, window, crowded_runs)
    got = [(-1 if r.row.doc_id is None else r.row.doc_id, r.n_words, r.n_removed, r.kept) for r in found.collect()]
    assert ordered(got) == ordered(expected)
    assert sum(r[2] for r in expected) > 100


def test_windows_with_equal_hashes_but_other_words_stay(spark):
    head = " ".join(f"w{i}" for i in range(19))
    odd = "a"  # of equal hash to its inverse, under any polynomial hash modulo 2**64
    while len(odd) < 1024:
        odd += odd.translate(str.maketrans("ab", "ba"))
    inverse = odd.translate(str.maketrans("ab", "ba"))
    # The hashes of the first two share 32 bits, those of the next two all 64.  Only the last row is a repeat.
    rows = [(1, f"{head} 7631"), (2, f"{head} 348560"), (3, f"x {head} {odd}"), (4, f"y {head} {inverse}"), (5, f"z {head} 348560 z")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartitionByRange(5, "doc_id")
    for table in (docs, docs.coalesce(1)):
        assert {r.row.doc_id: r.n_removed for r in remove_repeats(table).collect()} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 20}


def test_windows_around_a_common_phrase_do_not_meet_in_one_group(spark):
    phrase = " ".join(f"w{i}" for i in range(12))
    around = lambda i: " ".join(f"v{i}x{j}" for j in range(12))
    rows = [(i, i, f"{around(i)} {phrase} {around(-i)}") for i in range(1, 300)]
    runs = window_runs(spark.createDataFrame(rows, "doc BIGINT, tag INT, text STRING"), 20, 50)
    sizes = [r["count"] for r in runs.where("anchor is not null").groupBy("anchor").count().collect()]
    assert sum(sizes) > 1000 and max(sizes) <= 50


def test_fingerprint_groups_equal_a_comparison_of_all_pairs(spark):
    near = [(400 + i, " ".join(f"v{j if j != 7 * i else 999}" for j in range(300))) for i in range(6)]
    docs = odd_documents(spark, near)
    rows = docs.collect()
    prints = []
    for r in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    smallest = defaultdict(list)
    for r, g in zip(rows, group, strict=True):
        smallest[g] += [] if r.doc_id is None else [r.doc_id]
    expected = [(r.doc_id, p, min(smallest[g])) for r, p, g in zip(rows, prints, group, strict=True)]
    groups = near_duplicate_groups(docs)
    assert ordered((r.doc_id, r.fp % 2**64, r.component_id) for r in groups.collect()) == ordered(expected)
    kept = keep_one_per_group(docs, groups)
    assert kept.columns == docs.columns
    assert ordered(r.doc_id for r in kept.collect()) == ordered(min(s, default=None) for s in smallest.values())


def test_contamination_equals_a_search_for_every_window(spark):
    docs = odd_documents(spark)
    texts = [r.text for r in docs.collect()]
    items = [(1, " ".join(texts[45].split()[12:30])), (2, texts[7].upper()), (3, "w1 w2"), (4, ""), (5, None), (10, "w1 W2"), (None, "w3, w4")]
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = fold(text)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at : at + 10])].add(item)
    expected = []
    for r in docs.collect():
        w, hit, found = fold(r.text), set(), set()
        for key, ids in windows.items():
            for at in range(len(w) - len(key) + 1):
                if tuple(w[at : at + len(key)]) == key:
                    hit.update(range(at, at + len(key)))
                    found |= ids - {None}
        expected.append((r.doc_id, len(w), len(hit), sorted(map(str, found))))
    table = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    got = [tuple(r) for r in find_contamination(docs, table).collect()]
    assert ordered(got) == ordered(expected)
    assert drop_contaminated(docs, table).count() == sum(not e[2] for e in expected)


def test_packing_keeps_every_token_and_needs_no_padding(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    special = (500, "It's a <|endoftext|> “quoted”… word; don't!! İstanbul x² ¿qué?")
    docs = odd_documents(spark, [special]).where("doc_id is not null and doc_id <> 5")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs, path, capacity=256).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    tokenizer = Tokenizer.from_file(path)
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for p in sorted(pieces[r.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
    for s in sequences.values():
        ends = 0
        for p in sorted(s, key=lambda p: p.offset):
            assert p.offset == ends
            ends += p.length
        assert ends <= 256 and ends.bit_count() == 1


def test_documents_go_to_the_cheapest_sequence_with_room():
    pieces, left = assign([6, 5, 3, 2], [8, 8])
    assert [(doc, to) for doc, _, _, to, _ in pieces] == [(0, 0), (1, 1), (2, 1), (3, 0)]
    assert not left


def test_shards_are_even_and_keep_equal_texts_together(spark):
    docs = odd_documents(spark).where("doc_id is null or doc_id <> 304")
    rows = assign_shards(docs, shards=4).collect()
    assert len(rows) == docs.count()
    size, slots, shards = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert max(size.values()) < 1.2 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_license_notices_are_found_in_running_text(spark):
    gpl = next(t for _, t in NOTICES if t.startswith("This program"))
    changed = gpl.replace("redistribute it", "share it")
    extra = [(600, f"w1 w2 {gpl.upper()} w3"), (601, f"{'w4 ' * 50}\nReleased under the MIT license."), (602, f"w5 {changed}, w6"), (603, "license MIT the under Released")]
    notices = spark.createDataFrame(NOTICES, "license STRING, text STRING")
    found = {(r.doc_id, r.license): r for r in find_licenses(odd_documents(spark, extra), notices).collect()}
    assert set(found) == {(600, "AGPL-3.0"), (601, "MIT")} and found[601, "MIT"].start == 50
    assert found[600, "AGPL-3.0"].containment >= 0.8


def test_each_notice_is_reported_as_its_own_license_only(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    more = [
        ("GPL-2.0", gnu.format("program", "", 2)), ("GPL-3.0", gnu.format("program", "", 3)), ("GPL", gnu.format("program", "", 1)), ("AGPL-3.0", gnu.format("program", "Affero ", 3)),
        ("LGPL-2.1", gnu.format("library", "Lesser ", 2.1)), ("LGPL-3.0", gnu.format("program", "Lesser ", 3)),
    ]
    texts = [*NOTICES, *more]
    rows = [(i, f"w1 w2 {text} w3 w4") for i, (_, text) in enumerate(texts)]
    rows += [(None, f"{more[0][1]} Released under the MIT License. Licensed under CC BY 4.0"), (None, more[3][1])]
    notices = spark.createDataFrame(NOTICES, "license STRING, text STRING")
    found = find_licenses(spark.createDataFrame(rows, "doc_id INT, text STRING"), notices).collect()
    expected = [(i, name) for i, (name, _) in enumerate(texts)] + [(None, x) for x in ("GPL-2.0", "MIT", "CC-BY-4.0", "AGPL-3.0")]
    assert ordered((r.doc_id, r.license) for r in found) == ordered(expected)


def test_empty_tables_give_no_rows(spark):
    none = no_documents(spark)
    items = spark.createDataFrame([(1, "a b")], "item_id BIGINT, text STRING")
    assert remove_repeats(none).count() == near_duplicate_groups(none).count() == find_contamination(none, items).count() == 0
    assert find_contamination(odd_documents(spark), items.limit(0)).where("n_hit > 0").count() == 0
    assert assign_shards(none).count() == 0
    assert pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).count() == 0
