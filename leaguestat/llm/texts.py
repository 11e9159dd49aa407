"""Whole texts as byte arrays: word spans and hashes for a batch at a time.

Arrow keeps the texts of a batch in one buffer of UTF-8 bytes.  The helpers
here view that buffer with NumPy, so splitting and hashing words costs a few
operations per batch instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20  # texts viewed at once; a longer text is viewed alone
BASE = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only

#: Bytes between words: space, tab, line feed, vertical tab, form feed, return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII digits and letters, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Slice(NamedTuple):
    """Texts ``first`` to ``last`` of a batch; text k is data[offsets[k]:offsets[k + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word spans of a slice; the words of text k are numbers bounds[k] to bounds[k + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(part: Slice, is_word: np.ndarray) -> Words:
    """Longest runs of bytes marked in ``is_word``; no word crosses into the next text."""
    inside = is_word[part.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, part.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    rise = np.full(size, BASE, np.uint64)
    fall = np.full(size, np.uint64(pow(int(BASE), -1, 1 << 64)), np.uint64)
    rise[0] = fall[0] = 1
    return np.cumprod(rise, out=rise), np.cumprod(fall, out=fall)


def _table_size(length: int) -> int:
    """Texts of an ordinary slice share one table; longer ones share one per doubling."""
    return SLICE_BYTES + 1 if length <= SLICE_BYTES else 1 << length.bit_length()


def free_memory() -> None:
    """Leave nothing behind in a Python worker, which goes on to other stages."""
    _powers.cache_clear()
    pa.default_memory_pool().release_unused()


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running hash of a byte array, from which any span's hash follows."""
    rise, _ = _powers(_table_size(len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(BYTE_CODES[data], rise[:len(data)], out=sums[1:])
    np.cumsum(sums[1:], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes give equal hashes wherever they stand."""
    _, fall = _powers(_table_size(len(sums) - 1))
    return mix((sums[ends] - sums[starts]) * fall[starts])


def word_hashes(part: Slice, words: Words) -> np.ndarray:
    """Hash of each word with A-Z in lower case."""
    return span_hashes(prefix_sums(LOWER[part.data]), words.starts, words.ends)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring values; run i starts at value i."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * BASE + hashes[k:k + count]
    return mix(total)


def arrow_type(table: DataFrame, column: str) -> pa.DataType:
    """The Arrow type of a column, as Python tasks get it."""
    return table.select(column).limit(0).toArrow().schema.field(column).type


def map_texts(docs: DataFrame, keep: list[str], added: str, function: Callable[[Slice, pa.Array], list] | None = None,
              start: Callable[[], Callable[[Slice, pa.Array], list]] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` with new ones worked out from whole texts.

    ``added`` declares the new columns.  ``function`` gets a slice of texts, and
    the same texts as an Arrow array, and returns one array per new column.  If
    it has to remember things, give ``start`` instead, which makes it anew for
    each task.
    """
    new = T._parse_datatype_string(added).fields
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in [*(docs.schema[c] for c in keep), *new]])
    names, width = schema.names, len(keep)

    def run(batches):
        work = start() if start else function
        for batch in batches:
            text = batch.column(width)
            for part in text_slices(text):
                rows = batch.slice(part.first, part.last - part.first)
                results = [pa.array(x) if isinstance(x, np.ndarray) else x for x in work(part, rows.column(width))]
                yield pa.RecordBatch.from_arrays([*rows.columns[:width], *results], names)
        free_memory()

    return docs.select(*keep, F.col("text").cast("string").alias("_whole_text")).mapInArrow(run, schema)
