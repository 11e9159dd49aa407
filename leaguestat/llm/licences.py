"""Licence notices inside documents, retrieved by MinHash and confirmed by containment.

A document is read in overlapping windows.  Notices of about the same length
share windows at most 1.8 times as long as any of them, which start so close
together that a notice always lies whole in one.  A window and a notice are
compared when one of BANDS MinHash values agrees.  A notice of which a window
holds LEAST_CONTAINED has a similarity to it of at least 0.4, so it is missed
with a chance of 0.6 ** BANDS, below 1 in 10,000.  Matches then count exact
shared shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BANDS = 20
LEAST_CONTAINED = 0.8

#: Usual notices by SPDX identifier; one licence may have several.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version 3 "
                         "of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def word_runs(text: str) -> Column:
    """Hashes of every five neighbouring words of a text, in order; fewer words have none."""
    words = F.filter(F.split(F.lower(F.col(text).cast("string")), r"[\s\p{Punct}]+"), lambda w: w != "")
    hashed = F.transform(F.array(words), lambda ws: F.slice(
        F.transform(ws, lambda w, k: F.xxhash64(w, *[F.get(ws, k + n) for n in range(1, SHINGLE_WORDS)])),
        F.lit(1), F.greatest(F.size(ws) - SHINGLE_WORDS + 1, F.lit(0))))
    return F.coalesce(hashed[0], F.array().cast("array<long>"))


def bands(shingles: str) -> Column:
    """(band, least): the smallest shingle hash under each of BANDS hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band))).alias("least")))


def window_sizes(longest: int) -> list[tuple[int, int, int]]:
    """(longest notice, window, step) of each class of notices up to ``longest``, in shingles."""
    sizes, last = [], 0
    while last < longest:
        top, window = max(last + 1, last * 5 // 4), (last + 1) * 9 // 5
        sizes.append((top, window, window - top + 1))
        last = top
    return sizes


def find_licences(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """(doc_id, licence, shingle, contained): licence notices in each document.

    ``notices`` (licence, text) is a reference list of at most some thousand
    rows.  ``shingle`` is the place of the window, in words from the text's
    start, with the fullest match.  Texts and notices of fewer than five words
    match nothing, nor do null ones.  A repeated document row counts once.
    """
    listed = notices.select("licence", F.explode(F.array(word_runs("text"))).alias("runs")).select(
        "licence", F.size("runs").alias("size"), F.array_distinct("runs").alias("notice")).filter(F.size("notice") > 0)
    # Only a window that holds a notice's shingle can share a smallest hash with it.
    sought = listed.select("size", "notice").distinct().collect()
    classes, last = [], 0
    for top, window, step in window_sizes(max([row.size for row in sought], default=0)):
        own = sorted({s for row in sought if last < row.size <= top for s in row.notice})
        if own:
            classes.append((top, window, step, own))
        last = top
    if not classes:
        return docs.limit(0).select("doc_id", F.lit("").alias("licence"), F.lit(0).cast("long").alias("shingle"),
                                    F.lit(0.0).alias("contained"))
    length = F.coalesce(*[F.when(F.col("size") <= top, top) for top, *_ in classes])
    listed = listed.select("licence", "notice", length.alias("length"), F.explode(bands("notice")).alias("b"))
    known = sorted({s for *_, own in classes for s in own})
    hits = F.filter(F.transform("runs", lambda s, k: F.when(s.isin(known), F.struct(s.alias("s"), k.alias("k")))),
                    lambda hit: hit.isNotNull())
    near = docs.select("doc_id", F.explode(F.array(word_runs("text"))).alias("runs")).select(
        "doc_id", "runs", F.explode(F.array(hits)).alias("hits")).filter(F.size("hits") > 0)

    def starts(window: int, step: int, own: list[int]) -> Column:
        """Of the windows that hold a shingle of the class."""
        return F.array_distinct(F.flatten(F.transform(F.filter("hits", lambda hit: hit["s"].isin(own)), lambda hit: F.transform(
            F.sequence(F.greatest(F.ceil((hit["k"] - window + 1) / step), F.lit(0)), F.floor(hit["k"] / step)),
            lambda n: n * step))))

    sized = near.select("doc_id", "runs", F.explode(F.array(*[
        F.struct(F.lit(top).alias("length"), F.lit(window).alias("size"), starts(window, step, own).alias("starts"))
        for top, window, step, own in classes])).alias("c"))
    windows = sized.select("doc_id", "runs", "c.length", "c.size", F.explode("c.starts").alias("shingle")).select(
        "doc_id", "length", "shingle", F.array_distinct(
            F.slice("runs", (F.col("shingle") + 1).cast("int"), F.col("size"))).alias("window"))
    found = windows.withColumn("b", F.explode(bands("window"))).join(F.broadcast(listed), ["length", "b"])
    held = F.size(F.array_intersect("notice", "window")) / F.size("notice")
    matched = found.withColumn("contained", held).filter(F.col("contained") >= LEAST_CONTAINED)
    best = F.max(F.struct("contained", (-F.col("shingle")).alias("place")))
    return matched.groupBy("doc_id", "licence").agg(best.alias("best")).select(
        "doc_id", "licence", (-F.col("best.place")).alias("shingle"), F.col("best.contained").alias("contained"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    notices = spark.createDataFrame(NOTICES, "licence string, text string")
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"), notices)
