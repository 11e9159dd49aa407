"""Packing: nothing lost, nothing cut without need, and as few sequences as best fit needs."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from leaguestat.llm import packing

SCHEMA = "doc_id long, text string, piece string, task double"


def best_fit_decreasing(counts: np.ndarray) -> int:
    rooms: list[int] = []
    for size in range(len(counts) - 1, 0, -1):
        for _ in range(counts[size]):
            fitting = [room for room in rooms if room >= size]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else len(counts) - 1) - size)
    return len(rooms)


@pytest.mark.parametrize("shape", ["few", "even", "large", "one size", "none"])
def test_plans_hold_every_piece_and_use_few_sequences(shape):
    rng = np.random.default_rng(1)
    lengths = {"few": rng.integers(1, 65, 7), "even": rng.integers(1, 65, 600), "large": rng.integers(20, 45, 600),
               "one size": np.full(50, 24), "none": np.zeros(0, int)}[shape]
    counts = np.bincount(lengths, minlength=65)
    groups = packing.plan_sequences(counts)
    held = Counter()
    for sizes, number in groups:
        assert sum(sizes) <= 64 and number > 0
        held.update({size: times * number for size, times in Counter(sizes).items()})
    assert held == Counter(lengths.tolist())
    assert sum(number for _, number in groups) <= best_fit_decreasing(counts)


def test_equal_sequences_are_planned_together():
    counts = np.bincount(np.random.default_rng(2).integers(1, 65, 500), minlength=65)
    groups = packing.plan_sequences(counts * 10 ** 9)
    assert len(groups) < 64 * packing.STEPS
    assert sum(number for _, number in groups) <= best_fit_decreasing(counts) * 10 ** 9


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_are_whole_documents_packed_without_gaps(spark, folder):
    rng = random.Random(4)
    texts = [None, "", "a", "two words", "two words", "x" * 3000, "naïve 😀 ١٢٣ <|endoftext|>", " \n\t" * 40]
    texts += [" ".join(rng.choice(["tion", "the", "Été", "12"]) for _ in range(rng.randint(1, 300))) for _ in range(150)]
    rows = [(k, text, "?", 0.5) for k, text in enumerate(texts)] + [(None, "no id", "?", 0.5), (2, "again", "?", 0.5)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = packing.pack(docs, f"{folder}/byte_bpe_50k.tiktoken", room=100).collect()

    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    expected, lengths = [], []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start, piece = 0, 0
        while start < len(ids):
            stop = start + ((len(ids) - start - 1) % 100 + 1 if not piece else 100)
            expected.append((str(doc_id), piece, start, stop - start, zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())))
            lengths.append(stop - start)
            start, piece = stop, piece + 1
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)

    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(sequences) <= best_fit_decreasing(np.bincount(lengths, minlength=101))


def test_no_documents_need_no_sequences(spark, folder):
    assert packing.pack(spark.createDataFrame([], SCHEMA), f"{folder}/byte_bpe_50k.tiktoken").count() == 0
