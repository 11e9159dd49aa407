"""Text quality as a sum of learnt lookup tables, one per feature or pair.

The model is a generalised additive model with pairwise interactions.  Each
feature is cut into bins, and boosting visits the features in turn, each time
fitting a tree of two or three leaves to what the others leave unexplained
and adding it to that feature's table.  The pairs that explain most of the
rest then get tables of their own.  A score is one look-up per table, so it
can be read off and plotted feature by feature.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.llm import texts
from leaguestat.llm.labels import labelled_sample

SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6


def _marked(*spans: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in spans:
        table[first:last + 1] = True
    return table


#: Shares of a text's bytes that are features of it.
BYTE_CLASSES = {
    "upper": _marked((65, 90)),
    "lower": _marked((97, 122)),
    "digit": _marked((48, 57)),
    "space": ~texts.NOT_SPACE,
    "line_end": _marked((10, 10)),
    "sentence": np.isin(np.arange(256), list(b".,;:?'\"")),
    "shout": _marked((33, 33)),
    "bar": np.isin(np.arange(256), list(b"|\t")),
    "symbol": np.isin(np.arange(256), list(b"#$%&*+<=>@\\^_`{}~/[]")),
    "beyond_ascii": _marked((128, 255)),
    "control": _marked((0, 8), (14, 31), (127, 127)),
}
FEATURES = (*BYTE_CLASSES, "words", "word_length", "distinct_words", "repeated_neighbours",
            "repeated_pairs", "ends_in_symbol", "starts_upper")


def text_features(part: texts.Slice) -> np.ndarray:
    """One row of FEATURES per text; shares of an empty text are 0."""
    size = np.maximum(np.diff(part.offsets), 1)
    columns = []
    for marked in BYTE_CLASSES.values():
        columns.append(_per_text(marked[part.data], part.offsets) / size)
    words = texts.find_words(part, texts.NOT_SPACE)
    hashes, bounds = texts.word_hashes(part, words), words.bounds
    count = np.maximum(np.diff(bounds), 1)
    owner = np.repeat(np.arange(len(size), dtype=np.uint64), np.diff(bounds))
    pairs = texts.sequence_hashes(hashes, 2)
    inner = owner[1:] == owner[:-1]
    columns += [
        np.log1p(np.diff(bounds)),
        _per_text(words.ends - words.starts, bounds) / count,
        _distinct(hashes, owner, len(size)) / count,
        np.bincount(owner[1:][inner & (hashes[1:] == hashes[:-1])].astype(int), minlength=len(size)) / count,
        1 - (_distinct(pairs[inner], owner[1:][inner], len(size)) + 1) / count,
        _per_text(~texts.ALPHANUMERIC[part.data[words.ends - 1]], bounds) / count,
        _per_text(BYTE_CLASSES["upper"][part.data[words.starts]], bounds) / count,
    ]
    return np.stack(columns, 1)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _distinct(hashes: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """How many different hashes each text has."""
    keys = np.unique(texts.mix(hashes + owner * texts.BASE) >> np.uint64(20) | (owner << np.uint64(44)))
    return np.bincount((keys >> np.uint64(44)).astype(int), minlength=size)


class Model(NamedTuple):
    """Bin edges per feature, a table per feature, and a table per chosen pair."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    constant: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of good quality for each row of features."""
        bins = find_bins(rows, self.edges)
        total = np.full(len(rows), self.constant)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[_pair_bins(bins, a, b)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def find_bins(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(cut, rows[:, k], "right") for k, cut in enumerate(edges)], 1)


def _pair_bins(bins: np.ndarray, a: int, b: int) -> np.ndarray:
    step = BINS // PAIR_BINS
    return bins[:, a] // step * PAIR_BINS + bins[:, b] // step


def best_split(slope: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins into two leaves."""
    left, below = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    whole, total = slope.sum(), weight.sum()
    gain = (left ** 2 / (below + ridge) + (whole - left) ** 2 / (total - below + ridge)
            - whole ** 2 / (total + ridge))
    place = int(np.argmax(gain))
    return float(gain[place]), place + 1


def shallow_tree(slope: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Values per bin of a tree with up to three leaves."""
    cuts = [0, len(slope)]
    for _ in range(2):
        found = [(*best_split(slope[a:b], weight[a:b], ridge), a) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
        gain, place, start = max(found)
        if gain > 1e-9:
            cuts = sorted({*cuts, start + place})
    values = np.empty(len(slope))
    for a, b in zip(cuts, cuts[1:]):
        values[a:b] = slope[a:b].sum() / (weight[a:b].sum() + ridge)
    return values


def pair_tree(slope: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts one feature of a pair, then the other on each side."""
    best = (-1.0, np.zeros(slope.shape))
    for turn in (False, True):
        g, h = (slope.T, weight.T) if turn else (slope, weight)
        for cut in range(1, PAIR_BINS):
            values, gain = np.empty(g.shape), 0.0
            for rows in (slice(0, cut), slice(cut, None)):
                gs, hs = g[rows].sum(0), h[rows].sum(0)
                _, place = best_split(gs, hs, ridge)
                for columns in (slice(0, place), slice(place, None)):
                    leaf = gs[columns].sum() / (hs[columns].sum() + ridge)
                    values[rows, columns] = leaf
                    gain += leaf * gs[columns].sum()
            if gain > best[0]:
                best = (gain, values.T if turn else values)
    return best


def train(rows: np.ndarray, labels: np.ndarray, rounds: int = 120, pair_rounds: int = 30,
          rate: float = 0.15, ridge: float = 1.0) -> Model:
    """Cyclic boosting of the tables; with one label only, the model is that label's share."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    width = len(FEATURES)
    edges = [np.unique(np.quantile(rows[:, k], np.arange(1, BINS) / BINS)) if len(rows) else np.zeros(0)
             for k in range(width)]
    model = Model(edges, np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS ** 2)),
                  float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    bins = find_bins(rows, edges)
    total = np.full(len(rows), model.constant)

    def pulls(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(rounds):
        for k in range(width):
            values = rate * shallow_tree(*pulls(bins[:, k], BINS), ridge)
            model.tables[k] += values
            total += values[bins[:, k]]
    square = (PAIR_BINS, PAIR_BINS)
    gains = {(a, b): pair_tree(*(x.reshape(square) for x in pulls(_pair_bins(bins, a, b), PAIR_BINS ** 2)), ridge)[0]
             for a, b in combinations(range(width), 2)}
    pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    tables = np.zeros((len(pairs), PAIR_BINS ** 2))
    for _ in range(pair_rounds):
        for k, (a, b) in enumerate(pairs):
            at = _pair_bins(bins, a, b)
            values = rate * pair_tree(*(x.reshape(square) for x in pulls(at, PAIR_BINS ** 2)), ridge)[1].ravel()
            tables[k] += values
            total += values[at]
    return model._replace(pairs=pairs, pair_tables=tables)


def fit(docs: DataFrame, labels: DataFrame, label: str, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit to at most ``sample_rows`` labelled texts, a fixed sample by hash of doc_id."""
    def featurise(batches):
        for batch in batches:
            for part in texts.text_slices(batch.column("text")):
                rows = text_features(part)
                yield pa.record_batch({
                    "label": batch.column("label").slice(part.first, part.last - part.first),
                    "features": pa.FixedSizeListArray.from_arrays(rows.ravel(), len(FEATURES)).cast(
                        pa.list_(pa.float64()))})

    sample = labelled_sample(docs, labels, label, sample_rows)
    table = sample.select("label", "text").mapInArrow(featurise, "label int, features array<double>").toArrow()
    rows = table.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return train(rows, table.column("label").to_numpy().astype(float))


def with_score(docs: DataFrame, model: Model, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of every document and its score; null reads as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.map_texts(docs, keep, f"{name} double",
                           lambda part, _: [shared.value.score(text_features(part))])


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = with_score(docs, fit(docs, labels.filter(~held_out), "quality"), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
