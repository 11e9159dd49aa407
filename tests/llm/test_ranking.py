"""Ranked search against scores of every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from leaguestat.llm import ranking

DOCS, ITEMS = "doc_id long, text string, score string, rank int", "item_id long, text string, doc_id int"
RNG = random.Random(3)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "Mi", "é", "zu", "7") for b in ("ra", "ten", "só", "vi", "x1", "")]


def prose(count: int) -> str:
    return " ".join(WORDS[min(int(RNG.expovariate(0.15)), len(WORDS) - 1)] for _ in range(count))


def terms(text: str | None) -> list[bytes]:
    found = re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode())
    return [re.sub(rb"[A-Z]", lambda m: m[0].lower(), word) for word in found]


def plain_ranking(docs: list, items: dict, best: int) -> list:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    holding = Counter(word for _, count in counts for word in count)
    number, total = sum(1 for _, count in counts if count), sum(count.total() for _, count in counts)
    rows = []
    for item, words in items.items():
        scores = []
        for doc_id, count in counts:
            damping = 10 + 90 * count.total() * number // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[word] + 1)))
                        * (10 ** 9 * count[word] // (1000 * count[word] + 8 * damping)) for word in words if count[word])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item, place, None if no_id else doc_id, -score)
                 for place, (score, no_id, doc_id) in enumerate(sorted(scores)[:best], start=1)]
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))


@pytest.fixture(scope="module")
def rows():
    same = prose(30)
    odd = [None, "", " .,!? ", same, same, same.upper().replace("É", "é").replace("Ó", "ó"), "x" * 4000, prose(6000)]
    docs = [(k, text) for k, text in enumerate(odd + [prose(RNG.randint(1, 80)) for _ in range(400)])]
    return docs + [(3, prose(20)), (None, same)]  # a repeated id and a missing one


@pytest.mark.parametrize("stretch", [40, 1_000_000])
def test_ranks_equal_the_scores_of_all_documents(spark, rows, monkeypatch, stretch):
    monkeypatch.setattr(ranking, "STRETCH_POSTINGS", stretch)
    items = [(k, prose(RNG.randint(1, 30))) for k in range(12)]
    items += [(20, None), (21, ""), (22, "unheardof"), (None, prose(3)), (0, prose(2))]
    docs = spark.createDataFrame([(k, t, "?", 1) for k, t in rows], DOCS).repartition(3)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    found = ranking.rank_documents(docs, spark.createDataFrame([(k, t, 1) for k, t in items], ITEMS), best=5).collect()
    assert sorted(map(tuple, found), key=lambda row: (row[0] is None, row[0] or 0, row[1])) == plain_ranking(rows, wanted, 5)


def test_queries_in_several_passes_find_the_same(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(k, t, "?", 1) for k, t in rows], DOCS)
    items = spark.createDataFrame([(k, prose(8), 1) for k in range(9)], ITEMS).checkpoint()
    whole = sorted(ranking.rank_documents(docs, items).collect())
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 4)
    assert sorted(ranking.rank_documents(docs, items).collect()) == whole


def test_empty_tables(spark, rows):
    docs, items = spark.createDataFrame([(1, "one", "?", 1)], DOCS), spark.createDataFrame([(1, "one", 1)], ITEMS)
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0


def test_pairs_that_never_meet_add_no_more_than_one_of_them():
    import numpy as np
    index = ranking.build_index(np.array([0, 1, 2, 2]), np.array([0, 1, 0, 2]), np.array([5, 7, 4, 2]), 3, 3)
    assert ranking.bound_pairs(index, {(0, 1), (0, 2), (1, 1)}) == {(0, 1): 7, (0, 2): 6, (1, 1): 7}
