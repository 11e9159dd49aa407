"""Passages of benchmark items inside documents, found by Wu-Manber search.

Every ten neighbouring words of an item form a window.  The search reads a
text from one possible window end to the next: a shift table says, for the
two words at hand, how far the next window end can be at least, so most words
are never looked at.  Where the shift is nought, the windows ending in those
two words are compared word by word.

Texts are searched many at once: each stretch of text has its own reading
position, and NumPy moves them all forward together.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.llm import texts

WINDOW_WORDS = 10
TABLE_BITS = 18
BLOCK_WINDOWS = 200_000  # windows searched for in one pass; more take more passes
STRETCH = 512  # window ends that one reading position covers


class Patterns(NamedTuple):
    """Windows of one length, with the tables that find them."""

    windows: np.ndarray  # one row of word hashes each, sorted by ``suffixes``
    suffixes: np.ndarray  # hash of the last words of each window
    shifts: np.ndarray
    item_bounds: np.ndarray  # the items that hold window k are items[item_bounds[k]:item_bounds[k + 1]]
    items: np.ndarray


def _ending(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Hash of the one or two words that end at each position."""
    return hashes[at] if width == 1 else texts.mix(hashes[at - 1] * texts.BASE + hashes[at])


def build_patterns(windows: np.ndarray, items: np.ndarray) -> Patterns:
    """Tables for rows of word hashes; ``items`` names the item of each row."""
    windows, row = np.unique(windows, axis=0, return_inverse=True)
    length = windows.shape[1]
    width = min(2, length)
    shifts = np.full(1 << TABLE_BITS, length - width + 1, np.int64)
    for end in range(width - 1, length):
        found = _ending(windows.T, np.array(end), width) >> np.uint64(64 - TABLE_BITS)
        np.minimum.at(shifts, found, length - 1 - end)
    suffixes = _ending(windows.T, np.array(length - 1), width)
    order = np.argsort(suffixes, kind="stable")
    place = np.argsort(order)[row.ravel()]
    by_place = np.argsort(place, kind="stable")
    return Patterns(windows[order], suffixes[order], shifts,
                    np.searchsorted(place[by_place], np.arange(len(windows) + 1)), items[by_place])


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges first..last, and the range each is from."""
    count = last - first
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[owner], owner


def search(patterns: Patterns, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(last word, window row) of every occurrence; none crosses from one text into the next."""
    length = patterns.windows.shape[1]
    width = min(2, length)
    first, stop = bounds[:-1] + length - 1, bounds[1:]
    pieces, owner = _spread(np.zeros(len(first), int), np.maximum(0, -((first - stop) // STRETCH)))
    at = first[owner] + pieces * STRETCH
    end = np.minimum(at + STRETCH, stop[owner])
    stops = []
    while len(at):
        shift = patterns.shifts[_ending(hashes, at, width) >> np.uint64(64 - TABLE_BITS)]
        stops.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        reading = at < end
        at, end = at[reading], end[reading]
    at = np.concatenate(stops) if stops else np.zeros(0, int)
    suffix = _ending(hashes, at, width)
    row, owner = _spread(np.searchsorted(patterns.suffixes, suffix, "left"),
                         np.searchsorted(patterns.suffixes, suffix, "right"))
    at = at[owner]
    for k in range(length):
        same = patterns.windows[row, k] == hashes[at - length + 1 + k]
        at, row = at[same], row[same]
    return at, row


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, window): the hashed words of every window of every item."""
    def run(batches):
        for batch in batches:
            for part in texts.text_slices(batch.column("text")):
                words = texts.find_words(part, texts.ALPHANUMERIC)
                hashes = texts.word_hashes(part, words).view(np.int64)
                count = np.diff(words.bounds)
                length = np.minimum(count, WINDOW_WORDS)
                start, owner = _spread(words.bounds[:-1], words.bounds[:-1] + np.where(length, count - length + 1, 0))
                flat, _ = _spread(start, start + length[owner])
                yield pa.record_batch({
                    "item_id": batch.column("item_id").take(pa.array(owner + part.first)),
                    "window": pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], np.cumsum(length[owner]))), pa.int32()), pa.array(hashes[flat]))})

    return (items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "item_id string, window array<long>").distinct())


def scan(docs: DataFrame, shared: Broadcast[list[Patterns]], keep: list[str]) -> DataFrame:
    """(*keep, n_words, spans, items): where windows occur in each document, and whose they are."""
    def run(part: texts.Slice, _: pa.Array) -> list:
        words = texts.find_words(part, texts.ALPHANUMERIC)
        hashes, bounds = texts.word_hashes(part, words), words.bounds
        edge, names, owners = np.zeros(len(hashes) + 1, np.int64), [np.zeros(0, object)], [np.zeros(0, int)]
        for each in shared.value:
            last, row = search(each, hashes, bounds)
            np.add.at(edge, last - each.windows.shape[1] + 1, 1)
            np.add.at(edge, last + 1, -1)
            item, hit = _spread(each.item_bounds[row], each.item_bounds[row + 1])
            names.append(each.items[item])
            owners.append(np.searchsorted(bounds, last[hit], "right") - 1)
        return [np.diff(bounds), _span_lists(np.cumsum(edge)[:-1] > 0, bounds),
                _name_lists(np.concatenate(owners), np.concatenate(names), len(bounds) - 1)]

    return texts.map_texts(
        docs, keep, "n_words long, spans array<struct<first: long, last: long>>, items array<string>", run)


def _span_lists(hit: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Runs of hit words per text, counted from the text's first word; ``last`` is the word after."""
    before, after = np.append(False, hit[:-1]), np.append(hit[1:], False)
    before[bounds[bounds < len(hit)]] = False
    after[bounds[bounds > 0] - 1] = False
    first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after) + 1
    base = bounds[np.searchsorted(bounds, first, "right") - 1]
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(first, bounds), pa.int32()),
        pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], ["first", "last"]))


def _name_lists(owner: np.ndarray, names: np.ndarray, size: int) -> pa.Array:
    """Distinct names per text, sorted; an item without a name is left out."""
    found: list[set[str]] = [set() for _ in range(size)]
    for text, name in zip(owner.tolist(), names.tolist()):
        if name is not None:
            found[text].add(name)
    return pa.array([sorted(x) for x in found], pa.list_(pa.string()))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, spans, items) of every document, searched whole for every item.

    ``spans`` are the runs of words covered by item windows, ``items`` the ids
    of the items they come from.  Null texts have no words, and items without
    words are never found.  Windows are searched for in blocks of bounded
    size, one pass over the documents each.
    """
    windows = item_windows(items).checkpoint(eager=True)
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    # Rows with the same id and text have the same passages, so these two can name a row in every pass.
    text, row = F.coalesce(F.col("text").cast("string"), F.lit("")), ["doc_id", "_digest"]
    passes = []
    for block in range(blocks):
        table = windows.filter(F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks)) == block).toArrow()
        rows = table.column("window").to_pylist()
        lengths, ids = np.array([len(r) for r in rows], int), np.array(table.column("item_id").to_pylist(), object)
        shared = docs.sparkSession.sparkContext.broadcast([
            build_patterns(np.array([rows[k] for k in np.flatnonzero(lengths == size)], np.int64).view(np.uint64),
                           ids[lengths == size]) for size in np.unique(lengths)])
        if blocks == 1:
            return scan(docs, shared, ["doc_id"])
        # Written before the next pass, so that only one table of windows is held at a time.
        passes.append(scan(docs.withColumn("_digest", F.sha2(text, 256)), shared, row).checkpoint(eager=True))
        shared.destroy()
    # A list holds one entry per pass and row of the same id and text.
    merged = reduce(DataFrame.unionByName, passes).groupBy(*row).agg(
        F.first("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count(F.lit(1)) / blocks).cast("int").alias("_rows")) \
        .select("doc_id", "n_words", "spans", "items", F.explode(F.sequence(F.lit(1), "_rows")).alias("_copy")).drop("_copy")
    return merged.withColumn("spans", F.expr("""
        aggregate(spans, cast(array() as array<struct<first: long, last: long>>), (done, s) ->
          if(size(done) > 0 and s.first <= element_at(done, -1).last,
             concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).first as first,
                    greatest(element_at(done, -1).last, s.last) as last))),
             concat(done, array(s))))"""))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and which items."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
