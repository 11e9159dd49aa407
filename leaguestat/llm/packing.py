"""Packing documents into as few training sequences as possible.

Documents become token ids, and only those longer than a sequence are cut.
How the pieces share sequences depends on nothing but how many there are of
each length, so the packing is worked out on that histogram, whose size is the
sequence length and not the corpus.

A configuration is a set of lengths that fit one sequence.  The linear program
"cover every length by configurations, using as few as possible" is solved by
multiplicative weights: each length has a price, a knapsack over the prices
finds the best configurations, and lengths they cover become cheaper.  Whole
multiples of the configurations are kept; what rounding leaves over goes, the
longest first, where it fits best.

Spark then numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguestat.llm import texts
from leaguestat.llm.tokens import SPLIT_PATTERN, read_ranks
from leaguestat.session import shared_dir

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
STEPS = 200  # price changes; more come closer to the linear program's optimum
NEAR_BEST = 0.01  # configurations within this share of the best are used in a step
PRICE_RATE = 0.1
LEAST_AMOUNTS = (1, 2, 5, 20, 100, np.inf)  # the last leaves everything to best fit
PIECE = "doc_id {0}, piece int, start long, length int, ids_crc32 long, task int, turn long"


def knapsack(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``room``: the dearest contents, and which size was put in last (-1: none)."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), "right")
    for space in range(1, room + 1):
        best[space] = best[space - 1]
        if fitting[space]:
            total = best[space - sizes[:fitting[space]]] + prices[:fitting[space]]
            choice = total.argmax()
            if total[choice] > best[space]:
                best[space], last[space] = total[choice], choice
    return best, last


def _contents(sizes: np.ndarray, last: np.ndarray, seeds: np.ndarray, room: int) -> np.ndarray:
    """One row per seed: how often each size is in the dearest sequence that holds the seed."""
    rows = np.zeros((len(seeds), len(sizes)), np.int32)
    rows[np.arange(len(seeds)), seeds] = 1
    filled = np.maximum.accumulate(np.where(last >= 0, np.arange(len(last)), 0))
    space = filled[room - sizes[seeds]]
    while (space > 0).any():
        open_rows = np.flatnonzero(space)
        added = last[space[open_rows]]
        rows[open_rows, added] += 1
        space[open_rows] = filled[space[open_rows] - sizes[added]]
    return rows


def fractional_packing(counts: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sizes, configurations, amounts): near-optimal amounts that use no size more often than it is there.

    ``counts[n]`` says how many pieces have length n; the last n is the room.
    """
    room, sizes = len(counts) - 1, np.flatnonzero(counts)
    need, prices = counts[sizes].astype(float), sizes / room
    pool: dict[bytes, float] = defaultdict(float)
    for _ in range(steps if len(sizes) else 0):
        best, last = knapsack(sizes, prices, room)
        value = prices + best[room - sizes]
        seeds = np.flatnonzero(value >= (1 - NEAR_BEST) * value.max())
        rows = _contents(sizes, last, seeds, room)
        amounts = need[seeds] / rows[np.arange(len(seeds)), seeds]
        covered = amounts @ rows / need
        for row, amount in zip(rows, amounts / covered.max()):
            pool[row.tobytes()] += amount
        prices = prices * np.exp(-PRICE_RATE * covered / covered.max())
        prices /= prices.sum()
    rows = np.frombuffer(b"".join(pool), np.int32).reshape(len(pool), len(sizes))
    amounts = np.array(list(pool.values()))
    covered = amounts @ rows / need
    return sizes, rows, amounts / np.where(rows > 0, covered, 0).max(axis=1, initial=1e-300)


def best_fit(left: np.ndarray, groups: list[tuple[tuple[int, ...], int]]) -> list[tuple[tuple[int, ...], int]]:
    """Add ``left[n]`` pieces of each length n to the groups, the longest first, each where least room remains.

    A group is (lengths in one sequence, number of such sequences).  Equal
    sequences are filled together, so the work does not grow with their number.
    """
    room = len(left) - 1
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for lengths, number in groups:
        by_room[room - sum(lengths)].append((lengths, number))
    for size in range(room, 0, -1):
        todo = int(left[size])
        for space in range(size, room + 1):
            each = space // size
            while todo and (by_room[space] or space == room):
                lengths, number = by_room[space].pop() if by_room[space] else ((), -(-todo // each))
                full = min(number, todo // each)
                more = todo - full * each if full < number else 0
                for pieces, times in ((each, full), (more, 1 if more else 0), (0, number - full - (more > 0))):
                    if times:
                        by_room[space - pieces * size].append((lengths + (size,) * pieces, times))
                todo -= full * each + more
    return [group for found in by_room.values() for group in found]


def plan_sequences(counts: np.ndarray, steps: int = STEPS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences), holding exactly ``counts[n]`` pieces of each length n.

    Configurations wanted only a few times round badly, so several least
    amounts are tried, and the one that needs the fewest sequences is taken:
    never more than best fit alone would need.
    """
    sizes, rows, amounts = fractional_packing(counts, steps)
    whole = np.floor(amounts + 1e-9).astype(np.int64)
    plans = []
    for least in LEAST_AMOUNTS:
        used = np.where(whole >= least, whole, 0)
        left = counts.copy()
        left[sizes] -= used @ rows
        plans.append(best_fit(left, [(tuple(np.repeat(sizes, row).tolist()), number)
                                     for row, number in zip(rows[used > 0], used[used > 0].tolist())]))
    return min(plans, key=lambda groups: sum(number for _, number in groups))


class Places(NamedTuple):
    """Where the pieces of each length go, by their number within that length.

    Entry k holds from ``firsts[k]`` (length in the high bits) on, ``each[k]`` pieces a sequence.
    """

    firsts: np.ndarray
    sequences: np.ndarray
    each: np.ndarray
    offsets: np.ndarray

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the pieces with these lengths and numbers."""
        keys = _place_key(lengths.astype(np.int64), numbers)
        entry = np.searchsorted(self.firsts, keys, "right") - 1
        sequence, slot = np.divmod(keys - self.firsts[entry], self.each[entry])
        return self.sequences[entry] + sequence, self.offsets[entry] + slot * lengths


def _place_key(length, number):
    return (length << 48) + number


def list_places(groups: list[tuple[tuple[int, ...], int]]) -> Places:
    """The look-up table of a plan."""
    entries, taken, sequence = [], defaultdict(int), 0
    for lengths, number in groups:
        offset = 0
        for size in sorted(set(lengths)):
            each = lengths.count(size)
            entries.append((_place_key(size, taken[size]), sequence, each, offset))
            taken[size] += each * number
            offset += each * size
        sequence += number
    return Places(*np.array(sorted(entries), np.int64).reshape(-1, 4).T)


def cut_documents(docs: DataFrame, rank_file: str, room: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """The pieces of every document, each numbered among those of its length in its task.

    A document's ids are those of its whole text followed by ``end``.  If they
    exceed ``room``, all pieces but the first are full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                     mergeable_ranks={token: rank for rank, token in enumerate(shared.value)})
        task, seen = TaskContext.get().partitionId(), [0] * (room + 1)
        for batch in batches:
            for part in texts.text_slices(batch.column(1)):
                owner, rows = [], []
                for k in range(part.first, part.last):
                    ids = np.append(encoding.encode_to_numpy(batch.column(1)[k].as_py() or ""), end).astype("<u4")
                    edges = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
                    for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                        owner.append(k)
                        rows.append((piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes()), task,
                                     seen[stop - start]))
                        seen[stop - start] += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), *map(pa.array, np.array(rows, np.int64).T)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "turn"]).cast(target)

    target = pa.schema([("doc_id", texts.arrow_type(docs, "doc_id")), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int32()), ("ids_crc32", pa.int64()), ("task", pa.int32()), ("turn", pa.int64())])
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, PIECE.format(doc_id))


def pack(docs: DataFrame, rank_file: str, room: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT,
         steps: int = STEPS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of every document.

    A null text is an empty document, which still takes one token.  Rows that
    share a doc_id, or have none, are documents of their own.  No documents
    give no rows.
    """
    shared_dir(docs.sparkSession)
    # Written once, so that the numbers given in each task hold from here on.
    pieces = cut_documents(docs, rank_file, room, end).checkpoint(eager=True)
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    counts = np.zeros(room + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # one row a length
        counts[row.length] = row.pieces
    places = docs.sparkSession.sparkContext.broadcast(list_places(plan_sequences(counts, steps)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        (F.col("before") + F.col("turn")).alias("number"))

    def run(batches):
        for batch in batches:
            found = places.value.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(run, f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), rank_file)
