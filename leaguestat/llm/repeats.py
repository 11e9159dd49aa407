"""Removing bytes that repeat an earlier document, wherever the repeat starts.

Every string of LENGTH bytes that also starts in a document with a smaller
doc_id is removed.  Neighbouring strings that share their smallest GRAM-byte
hash travel together as one passage, to the task that this hash names, so
equal strings always meet and each is sent once.  Copies of a passage are folded
before they are sent: all but those of the smallest doc_id are known to repeat
it.  In the task, passages that are still copies of each other count as one.
Stretches that different passages share are put in suffix order, where equal
strings stand side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.llm import texts
from leaguestat.llm.suffixes import suffix_order

LENGTH = 50
GRAM = 12
TASK_BYTES = 1_000_000  # of text whose passages one task compares, on average


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``first`` and hold ``count``."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(a.tobytes() for a in arrays), 7)


def passages(part: texts.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, content, text number, start, strings) of the slice's passages.

    A passage of n strings has n + LENGTH - 1 bytes; ``content`` is their hash.
    """
    data, offsets = part.data, part.offsets
    if len(data) < LENGTH:
        return (*[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 3)
    at, sums = np.arange(len(data) - GRAM + 1), texts.prefix_sums(data)
    least, width, grams = texts.span_hashes(sums, at, at + GRAM), 1, LENGTH - GRAM + 1
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (grams - width)], least[grams - width:]) if grams > width else least
    count = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    start = _spread(offsets[:-1], count)
    owner = np.repeat(np.arange(len(count)), count)
    if not len(start):
        return (*[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 3)
    key = least[start]
    new = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))))
    strings = np.diff(np.append(new, len(start)))
    content = texts.span_hashes(sums, start[new], start[new] + strings + LENGTH - 1)
    return key[new], content, owner[new], start[new], strings


def _edges(count: np.ndarray) -> np.ndarray:
    """Where each of several neighbouring ranges of ``count`` begins, and where the last ends."""
    return np.concatenate(([0], np.cumsum(count)))


def _distinct(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(one, copy_of, owner): a span of each content, the content of every span, and its smallest document."""
    _, one, copy_of = np.unique(texts.span_hashes(sums, starts, ends), return_index=True, return_inverse=True)
    owner = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(owner, copy_of, docs)
    return one, copy_of, owner


def _in_several(hashes: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Which strings also stand in another passage."""
    order = np.argsort(hashes)
    ranked, holder = hashes[order], passage[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    several = np.minimum.reduceat(holder, first) != np.maximum.reduceat(holder, first)
    found = np.empty(len(hashes), bool)
    found[order] = np.repeat(several, np.diff(first, append=len(hashes)))
    return found


def owners_by_order(data: np.ndarray, strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """As ``first_owners``; all suffixes are put in order, where equal strings are neighbours."""
    number = np.full(len(data), -1)  # of the string that starts at a byte, if it ends in its passage
    number[_spread(_edges(strings + LENGTH - 1)[:-1], strings)] = np.arange(strings.sum())
    ranked = suffix_order(data)
    ranked = ranked[number[ranked] >= 0]
    eight = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64)[:, 0]
    differs = np.zeros(len(ranked) - 1, bool)
    for skip in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        differs |= eight[ranked[1:] + skip] != eight[ranked[:-1] + skip]
    first = np.flatnonzero(np.append(True, differs))
    string = number[ranked]
    smallest = np.minimum.reduceat(np.repeat(docs, strings)[string], first)
    owner = np.empty(len(string), np.int64)
    owner[string] = np.repeat(smallest, np.diff(first, append=len(string)))
    return owner


def first_owners(data: np.ndarray, strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every string of every passage in turn, the smallest doc_id it starts in.

    ``data`` holds the passages one after another, ``strings`` how many strings
    each has, and ``docs`` the document of each.
    """
    bounds = _edges(strings + LENGTH - 1)
    sums = texts.prefix_sums(data)
    one, copy_of, owner = _distinct(sums, bounds[:-1], bounds[1:], docs)
    start = _spread(bounds[one], strings[one])
    passage = np.repeat(np.arange(len(one)), strings[one])
    first = owner[passage]
    # The stretches that different passages share.
    shared = _in_several(texts.span_hashes(sums, start, start + LENGTH), passage)
    joins = shared[1:] & shared[:-1] & (passage[1:] == passage[:-1])
    opens = np.flatnonzero(shared & ~np.append(False, joins))
    if len(opens):
        count = np.flatnonzero(shared & ~np.append(joins, False)) - opens + 1
        begin = start[opens]
        part, part_of, least = _distinct(sums, begin, begin + count + LENGTH - 1, first[opens])
        found = owners_by_order(data[_spread(begin[part], count[part] + LENGTH - 1)], count[part], least)
        first[shared] = found[_spread(_edges(count[part])[part_of], count)]
    return first[_spread(_edges(strings[one])[copy_of], strings)]


def deal(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """(bucket, packed): the passages of (doc_id, variant, text) batches for the tasks that compare them.

    A place in a text is its byte, with the text's variant in the upper 32 bits.

    Of the copies in one slice of texts only those of the smallest doc_id are
    sent.  The spans of the others travel along, spread over all buckets.
    """
    for batch in batches:
        ids, variants = batch.column("doc_id").to_numpy(), batch.column("variant").to_numpy()
        column = batch.column("text")
        for part in texts.text_slices(column, 4 * texts.SLICE_BYTES):
            found = []
            for piece in texts.text_slices(column.slice(part.first, part.last - part.first)):
                key, content, text, start, strings = passages(piece)
                found.append((key, content, text + piece.first, start + part.offsets[piece.first], strings))
            key, content, text, start, strings = map(np.concatenate, zip(*found))
            docs, begin = ids[part.first + text], start - part.offsets[text] + (variants[part.first + text] << 32)
            copy_of = np.unique(content, return_inverse=True)[1]
            least = np.full(len(content), np.iinfo(np.int64).max)
            np.minimum.at(least, copy_of, docs)
            copies = docs > least[copy_of]
            joins = copies[1:] & copies[:-1] & (text[1:] == text[:-1])
            opens = np.flatnonzero(copies & ~np.append(False, joins)[:len(copies)])
            closes = np.flatnonzero(copies & ~np.append(joins, False)[:len(copies)])
            spans = np.stack([docs[opens], begin[opens], begin[closes] + strings[closes] + LENGTH - 1], 1)
            sent = np.flatnonzero(~copies)
            bucket = (key[sent] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, cut = np.unique(bucket[order], return_index=True)
            packed = []
            dealt = np.split(sent[order], cut[1:]) if len(order) else []
            for number, rows in enumerate(dealt):
                bytes_ = part.data[_spread(start[rows], strings[rows] + LENGTH - 1)]
                own = spans[number::len(dealt)]
                packed.append(_pack(np.array([len(rows), len(own)]), own, np.diff(docs[rows], prepend=0),
                                    begin[rows].astype(np.int32), (begin[rows] >> 32).astype(np.int32),
                                    strings[rows].astype(np.int32), bytes_))
            yield pa.record_batch({"bucket": found, "packed": pa.array(packed, pa.binary())})


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(spans, doc_id, start, strings, bytes) that ``deal`` packed; spans are rows of doc_id, first, last."""
    raw = zstandard.decompress(packed)
    count, known = np.frombuffer(raw, np.int64, 2).tolist()
    at = 16 + 24 * known
    return (np.frombuffer(raw, np.int64, 3 * known, 16).reshape(-1, 3), np.cumsum(np.frombuffer(raw, np.int64, count, at)),
            np.frombuffer(raw, np.int32, count, at + 8 * count)
            + (np.frombuffer(raw, np.int32, count, at + 12 * count).astype(np.int64) << 32),
            np.frombuffer(raw, np.int32, count, at + 16 * count).astype(np.int64),
            np.frombuffer(raw, np.uint8, -1, at + 20 * count))


def with_variant(docs: DataFrame) -> tuple[DataFrame, int]:
    """(doc_id, variant, text) of the documents, and the bytes of their texts.

    ``variant`` tells different texts of one doc_id apart; it is 0 where every doc_id has one text.
    """
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    variant = F.shiftrightunsigned(F.xxhash64("text"), 33)
    found = whole.groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("size"),
        (F.col("doc_id").isNotNull() & (F.min(variant) != F.max(variant))).alias("several")).agg(
        F.sum("size"), F.max("several")).first()
    return whole.select("doc_id", (variant if found[1] else F.lit(0).cast("long")).alias("variant"), "text"), found[0] or 0


def repeated_spans(docs: DataFrame, total: int) -> DataFrame:
    """(doc_id, first, last): byte spans of ``with_variant`` texts that repeat a smaller doc_id; they may overlap."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(parts, -(-total // TASK_BYTES))

    def compare(table: pa.Table) -> pa.Table:
        known, ids, start, strings, data = map(np.concatenate, zip(*[unpack(p.as_py()) for p in table.column("packed")]))
        repeated = first_owners(data, strings, ids) < np.repeat(ids, strings)
        edges = np.concatenate(([0], np.cumsum(strings)))[:-1]
        opens = repeated & ~np.append(False, repeated[:-1])
        opens[edges] = repeated[edges]
        closes = repeated & ~np.append(repeated[1:], False)
        closes[edges[1:] - 1] = repeated[edges[1:] - 1]
        begin, stop = np.flatnonzero(opens), np.flatnonzero(closes)
        row = np.searchsorted(edges, begin, "right") - 1
        return pa.table({"doc_id": np.append(known[:, 0], ids[row]),
                         "first": np.append(known[:, 1], start[row] + begin - edges[row]),
                         "last": np.append(known[:, 2], start[row] + stop - edges[row] + LENGTH)})

    return (docs.filter(F.col("doc_id").isNotNull())
            .mapInArrow(lambda batches: deal(batches, buckets), "bucket long, packed binary")
            .groupBy("bucket").applyInArrow(compare, "doc_id long, first long, last long"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's bytes without those it repeats.

    ``doc_id`` must be an integer.  Null texts are empty; texts shorter than
    LENGTH bytes, rows without a doc_id and the smallest doc_id that holds a
    string keep it.  Rows of one doc_id, with the same text or others, do not repeat each other.
    """
    def shrink(part: texts.Slice, column: pa.Array) -> list:
        return [pa.array([zstandard.compress((t or "").encode(), 3) for t in column.to_pylist()], pa.binary())]

    def cut(batches):
        for batch in batches:
            removed, count, sizes, kept = [], [], [], []
            for variant, packed, spans in zip(batch.column("variant").to_pylist(), batch.column("packed"), batch.column("spans")):
                data = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    first, last = (spans.values.field(name).to_numpy() - (variant << 32) for name in ("first", "last"))
                    own = (first >= 0) & (last <= len(data))
                    np.add.at(edge, first[own], 1)
                    np.add.at(edge, last[own], -1)
                gone = np.cumsum(edge)[:-1] > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                count.append(int((gone & ~np.append(False, gone[:-1])).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(count, pa.int64()),
                "kept": pa.array(kept, pa.binary())})

    # The spans of one document, bounded by its length.
    told, total = with_variant(docs)
    spans = repeated_spans(told, total).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    whole = texts.map_texts(told, ["doc_id", "variant"], "packed binary", shrink)
    return whole.join(spans, "doc_id", "left").select("doc_id", "variant", "packed", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats documents before it, with a digest of what is left."""
    done = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
