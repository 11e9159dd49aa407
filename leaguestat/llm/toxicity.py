"""Toxicity scores that hold steady when the people a text is about change.

A linear model over hashed words and word beginnings is fitted to labelled
texts.  Beside the usual loss, each labelled text that names a group of
people is read again with the identity terms swapped, and the model pays for
the squared change of its score.  Weight that a group's name has picked up
from its company in the toxic examples is driven out that way, so neutral
mentions of the group are not flagged.

Fitting reads a bounded sample of labelled texts; scoring reads every text
whole, in vectorised batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.llm import texts
from leaguestat.llm.labels import labelled_sample

#: Terms that name groups of people; those of one line stand in for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("american", "mexican", "chinese", "indian", "russian", "african", "european"),
    ("immigrant", "refugee", "native", "foreigner"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)
PREFIXES = (4, 5, 6)  # bytes; a word's beginning stands for its inflected forms
BITS = 18
SAMPLE_ROWS = 12_000
LEAST_TEXTS = 3
LEAST_DEVIATIONS = 2.0


class Features(NamedTuple):
    """Distinct feature numbers of each text: those of text k are ids[bounds[k]:bounds[k + 1]]."""

    ids: np.ndarray
    bounds: np.ndarray


def _word_features(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per word: the numbers of the word and of its beginnings."""
    columns = [texts.span_hashes(sums, starts, ends)]
    for size in PREFIXES:
        # A shorter word repeats its own number, which changes nothing.
        part = texts.mix(texts.span_hashes(sums, starts, np.minimum(ends, starts + size)) + np.uint64(size))
        columns.append(np.where(ends - starts > size, part, columns[0]))
    return np.stack(columns, 1) >> np.uint64(64 - BITS)


def text_features(part: texts.Slice) -> Features:
    """Which features each text of the slice has, however often."""
    words = texts.find_words(part, texts.ALPHANUMERIC)
    found = _word_features(texts.prefix_sums(texts.LOWER[part.data]), words.starts, words.ends)
    owner = np.repeat(np.arange(len(part.offsets) - 1, dtype=np.uint64), np.diff(words.bounds))
    keys = np.unique((owner[:, None] << np.uint64(BITS)) | found)
    bounds = np.searchsorted(keys, np.arange(len(part.offsets), dtype=np.uint64) << np.uint64(BITS))
    return Features((keys & np.uint64((1 << BITS) - 1)).astype(np.int64), bounds)


def identity_features() -> list[list[np.ndarray]]:
    """For each line of identity terms, the feature numbers of each term."""
    groups = []
    for terms in IDENTITY_TERMS:
        part = next(texts.text_slices(pa.array(terms)))
        words = texts.find_words(part, texts.ALPHANUMERIC)
        found = _word_features(texts.prefix_sums(part.data), words.starts, words.ends)
        groups.append([np.unique(row).astype(np.int64) for row in found])
    return groups


class Model(NamedTuple):
    """Weights by feature number, and the constant term."""

    weights: np.ndarray
    constant: float

    def score(self, found: Features) -> np.ndarray:
        """Chance that each text is toxic; a text without words gets the constant's."""
        sums = np.concatenate(([0.0], np.cumsum(self.weights[found.ids])))
        return _logistic(sums[found.bounds[1:]] - sums[found.bounds[:-1]] + self.constant)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def counterfactuals(flat: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature changes (pair number, feature, +1 or -1) when a text's identity terms are swapped.

    Every text that has all features of a term is paired with its copies that
    have, in place of them, those of each other term of the same line.
    """
    groups = identity_features()
    named = np.zeros(1 << BITS, bool)
    named[np.concatenate([term for group in groups for term in group])] = True
    flat, owner = flat[named[flat]], owner[named[flat]]
    pairs, ids, signs, count = [], [], [], 0
    for row in np.split(flat, np.flatnonzero(np.diff(owner)) + 1):
        for group in groups:
            for term in group:
                if not np.isin(term, row).all():
                    continue
                for other in group:
                    gone, come = np.setdiff1d(term, other), np.setdiff1d(other, row)
                    if other is not term:
                        pairs.append(np.full(len(gone) + len(come), count))
                        ids += [gone, come]
                        signs += [np.full(len(gone), -1.0), np.full(len(come), 1.0)]
                        count += 1
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) if x else empty for x in (pairs, ids, signs))


def telling_features(flat: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features that toxic texts have more often than chance explains, and their log odds ratios.

    Only evidence of toxicity counts: no amount of harmless text hides an insult.
    """
    toxic = np.bincount(flat[labels[owner] > 0], minlength=1 << BITS) + 0.5
    clean = np.bincount(flat[labels[owner] == 0], minlength=1 << BITS) + 0.5
    n_toxic, n_clean = labels.sum() + 1, len(labels) - labels.sum() + 1
    ratio = np.log(toxic / (n_toxic - toxic)) - np.log(clean / (n_clean - clean))
    chance = np.sqrt(1 / toxic + 1 / clean + 1 / (n_toxic - toxic) + 1 / (n_clean - clean))
    chosen = np.flatnonzero((ratio > LEAST_DEVIATIONS * chance) & (toxic > LEAST_TEXTS))
    return chosen, ratio[chosen]


def train(rows: list[np.ndarray], labels: np.ndarray, fairness: float = 1.0, ridge: float = 1e-3,
          toxic_cost: float = 3.0, steps: int = 300, rate: float = 0.05) -> Model:
    """Fit the weights by Adam on log loss + fairness * squared score change + ridge.

    ``rows`` holds each text's feature numbers.  A feature enters with its log
    odds ratio as its value, so words that set the labels apart need little
    weight and chance company needs much.  A missed toxic text costs ``toxic_cost`` times a false alarm.  Without both labels the model is
    the constant share of toxic rows.
    """
    weights = np.zeros(1 << BITS)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    constant = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Model(weights, constant)
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    used, values = telling_features(flat, owner, labels)
    place = np.full(1 << BITS, -1)
    place[used] = np.arange(len(used))
    pairs, ids, signs = counterfactuals(flat, owner)
    known = place[ids] >= 0  # any other feature has weight 0 in both readings
    pairs, at, signs = pairs[known], place[ids[known]], signs[known]
    kept = place[flat] >= 0
    flat, owner = place[flat[kept]], owner[kept]
    cost = np.where(labels > 0, toxic_cost, 1.0) / len(rows)
    w, b = np.zeros(len(used)), constant
    mean, spread = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        scaled = w * values
        error = _logistic(np.bincount(owner, scaled[flat], len(rows)) + b) - labels
        error *= cost
        slope = np.bincount(flat, error[owner], len(used))
        if len(pairs):
            change = np.bincount(pairs, signs * scaled[at])
            slope += 2 * fairness * np.bincount(at, signs * change[pairs], len(used)) / len(change)
        slope = np.append(slope * values + ridge * w, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        move = rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights[used] = w * values
    return Model(weights, float(b))


def fit(docs: DataFrame, labels: DataFrame, label: str, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit to at most ``sample_rows`` labelled texts, a fixed sample by hash of doc_id."""
    def featurise(batches):
        for batch in batches:
            for part in texts.text_slices(batch.column("text")):
                found = text_features(part)
                yield pa.record_batch({
                    "label": batch.column("label").slice(part.first, part.last - part.first),
                    "ids": pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()),
                                                    pa.array(found.ids, pa.int32()))})

    sample = labelled_sample(docs, labels, label, sample_rows)
    table = sample.select("label", "text").mapInArrow(featurise, "label int, ids array<int>").toArrow()
    column = table.column("ids").combine_chunks()
    flat, bounds = column.flatten().to_numpy(), np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy())))
    rows = [flat[a:b] for a, b in zip(bounds[:-1].astype(int), bounds[1:].astype(int))]
    return train(rows, table.column("label").to_numpy().astype(float))


def with_score(docs: DataFrame, model: Model, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of every document and its score; null and empty texts are scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.map_texts(docs, keep, f"{name} double",
                           lambda part, _: [shared.value.score(text_features(part))])


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = with_score(docs, fit(docs, labels.filter(~held_out), "toxic"), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
