"""Fingerprints and likenesses against sets built in plain Python, on texts made up for the test."""

from __future__ import annotations

import re
import string

from pyspark.sql import functions as F

from leaguestat.llm import fingerprints as P

WORDS = "ka lo mi zu ra ten vi so pe du".split()
TEXTS = [" ".join(WORDS[(k * k + at * 3 + at // 7) % 10] for at in range(k)) for k in (1, 3, 5, 8, 20, 60, 200)]
TEXTS += [None, "", " ., ", TEXTS[-1].upper(), TEXTS[-1] + "! " + TEXTS[-2], "zu " * 90]


def test_comparisons_equal_plain_sets(spark):
    rows = [(k, text, TEXTS[k - 1], TEXTS[k - 2]) for k, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, following string")
    found = {r.doc_id: r for r in P.compare_versions(table, ["doc_id"]).collect()}

    runs = {}
    for text in TEXTS:
        words = [word for word in re.split(r"[\s" + re.escape(string.punctuation) + "]+", (text or "").lower()) if word]
        runs[text] = [words[k:k + 5] for k in range(max(1, len(words) - 4))] if words else []
    # Hashes come from Spark; which are kept, and what that says, is worked out here.
    every = [(text, [w + [None] * (5 - len(w)) for w in part]) for text, part in runs.items()]
    hashed = spark.createDataFrame(every, "text string, runs array<array<string>>").select("text", F.transform(
        "runs", lambda w: F.xxhash64(*[w[k] for k in range(5)])).alias("h")).collect()
    prints = {r.text: {h for h in r.h if h < P.LIMIT} or set(sorted(r.h)[:1]) for r in hashed}

    def near(one, other):
        if not one or not other:
            return (float(one == other), True)
        if not one & other and max(min(one), min(other)) >= P.LIMIT:
            return (0.0, False)
        return (len(one & other) / min(len(one), len(other)), True)

    for k, text, edited, following in rows:
        row = found[k]
        assert row.fingerprint == "".join(f"{h & (1 << 64) - 1:016X}" for h in sorted(prints[text]))
        assert (row.near_edited, row.edited_told) == near(prints[text], prints[edited])
        assert (row.near_next, row.next_told) == near(prints[text], prints[following])
