"""License notices in documents: MinHash bands retrieve notice templates, exact shingles confirm them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.contamination import folded_words
from rentflow.operators.joins import broadcast_if_small
from rentflow.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# One minimum each.  Windows that share 80% with a template miss all eight less than once in 5,000 times.
BANDS = 8

_GNU = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License"
_FSF = "as published by the Free Software Foundation, either version {} of the License"

# SPDX identifiers and the notices by which works declare them.  GPL and LGPL are for notices that name no known version.
NOTICES = [
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work"),
    ("GPL", _GNU.format("program", "")),
    ("GPL", "This work is licensed under the GNU General Public License"),
    ("GPL-2.0", f"{_GNU.format('program', '')} {_FSF.format(2)}"),
    ("GPL-2.0", f"{_GNU.format('program', '')} version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", f"{_GNU.format('program', '')} {_FSF.format(3)}"),
    ("GPL-3.0", f"{_GNU.format('program', '')} version 3 as published by the Free Software Foundation"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LGPL", _GNU.format("library", "Lesser")),
    ("LGPL", _GNU.format("program", "Lesser")),
    ("LGPL-2.1", f"{_GNU.format('library', 'Lesser')} {_FSF.format(2.1)}"),
    ("LGPL-2.1", f"{_GNU.format('program', 'Lesser')} {_FSF.format(2.1)}"),
    ("LGPL-3.0", f"{_GNU.format('library', 'Lesser')} {_FSF.format(3)}"),
    ("LGPL-3.0", f"{_GNU.format('program', 'Lesser')} {_FSF.format(3)}"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def _shingles(words: str) -> Column:
    """Hash of each run of five words; one for all words if there are fewer; none without words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))).otherwise(F.array().cast("array<bigint>"))


def find_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """(doc_id, license, notice, start, containment) for each notice (license, text) in the rows of ``docs`` (doc_id, text).

    Documents are seen as overlapping windows as long as the notice.  A window is a candidate if the
    least of its shingles' hashes equals the notice's, under one of eight hash functions.  The two least
    shingles are then the same one, so windows are formed only around shingles that are a notice's least.  A
    candidate is confirmed if at least 80% of the notice's shingles stand there, or a quarter of a window
    around it.  ``start`` is the first such word (from 0), containment the largest share.  Where several notices
    match at one place, as those of related licenses do, the one with the largest share counts, or the longest of these.

    Null and empty texts hold no notice, and notices without words are not found.  Repeated rows are
    reported once, as is a notice that stands several times in a document.  Other columns are ignored.
    """
    known = notices.select("license", F.col("text").alias("notice"), folded_words("text").alias("w")).distinct()
    known = known.select("license", "notice", F.array_distinct(_shingles("w")).alias("parts"), F.size(_shingles("w")).alias("long"))

    def least(band: int) -> Column:
        return F.array_min(F.transform("parts", lambda s: F.struct(F.xxhash64(s, F.lit(band)).alias("value"), s.alias("shingle"), F.lit(band).alias("band"))))

    bands = known.where(F.size("parts") > 0).select("*", F.explode(F.array(*map(least, range(BANDS)))).alias("m")).select("license", "notice", "parts", "long", "m.*")
    # The explodes of one array keep the optimizer from computing it anew for each use.
    text = F.xxhash64("text").alias("row")  # tells rows with the same doc_id apart
    rows = docs.select("doc_id", text, F.explode(F.array(folded_words("text"))).alias("words"))
    rows = rows.select("doc_id", "row", F.explode(F.array(_shingles("words"))).alias("all"))
    placed = rows.select("doc_id", "row", "all", F.posexplode("all").alias("at", "shingle"))
    near = placed.join(broadcast_if_small(bands), "shingle")
    step = F.greatest(F.lit(1), F.floor(F.col("long") / 4)).cast("int")
    last = F.floor(F.col("at") / step).cast("int") * step
    starts = F.sequence(F.greatest(F.lit(0), last - F.floor((F.col("long") - 1) / step).cast("int") * step), last, step)
    windows = near.select("*", step.alias("step"), F.explode(starts).alias("start"))
    window = F.slice("all", F.col("start") + 1, F.col("long"))
    least_there = F.array_min(F.transform(window, lambda s: F.when(F.col("band") >= 0, F.xxhash64(s, "band"))))
    candidates = windows.where(least_there == F.col("value"))
    first = F.greatest(F.lit(0), F.col("start") - F.col("step"))
    around = F.slice("all", first + 1, F.col("start") - first + F.col("long") + F.col("step"))
    shared = F.array_intersect("parts", around)
    place = F.array_position(F.transform(around, lambda s: F.array_contains("parts", s)), True) - 1 + first
    share = (F.size(shared) / F.size("parts")).alias("containment")
    checked = candidates.select("doc_id", "row", "license", "notice", "long", place.alias("start"), share).where(F.col("containment") >= CONTAINMENT)
    reach = known.agg(F.max("long")).first()[0] or 0
    near_by = Window.partitionBy("doc_id", "row").orderBy("start").rangeBetween(-reach, reach)
    others = F.collect_set(F.struct("start", "long", "containment")).over(near_by)

    def beaten(other: Column) -> Column:
        """Whether ``other`` matches better and the middle of the shorter notice lies in the longer."""
        better = F.struct(other["containment"], other["long"]) > F.struct("containment", "long")
        apart = F.abs(2 * other["start"] + other["long"] - 2 * F.col("start") - F.col("long"))
        return better & (apart <= F.greatest(other["long"], F.col("long")))

    best = checked.distinct().withColumn("others", others).where(~F.exists("others", beaten))
    return best.groupBy("doc_id", "license", "notice").agg(F.min("start").alias("start"), F.max("containment").alias("containment"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in all documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"), spark.createDataFrame(NOTICES, "license STRING, text STRING"))
