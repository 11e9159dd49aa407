"""The documents that answer each query best, ranked by the words they share.

The search keeps each query's best documents so far and skips all that cannot
join them.  A term can add no more to a score than its largest impact, so terms
whose largest impacts together stay below the worst score kept need not be
looked up on their own (MaxScore).  Here terms are paired: for each pair, the
documents holding both are listed beforehand with their largest joint impact.
A pair can add no more than that, or than one of its terms alone, which is
often far less than the sum of both.  So more terms, and often whole stretches
of documents, are skipped.

Documents are read twice: once to count terms over all of them, and once to
search.  Only terms of the queries are indexed, in memory, a stretch of
documents at a time.  Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguestat.llm import texts

BEST = 10
QUERIES_AT_ONCE = 1_000  # queries searched for in one pass; more take more passes
STRETCH_POSTINGS = 1_000_000  # terms of documents indexed at once
NO_ID = (1 << 63) - 1  # stands for a null doc_id, which ranks last among equals


class Queries(NamedTuple):
    """Queries by number, with their distinct terms as places in the sorted ``vocabulary``."""

    ids: pa.Array
    terms: list[np.ndarray]
    vocabulary: np.ndarray


def read_queries(table: pa.Table) -> Queries:
    """Queries from (item_id, text); rows that share an id are one query with the terms of all."""
    table = table.combine_chunks()
    found: dict = {}
    for part in texts.text_slices(table.column("text").combine_chunks()):
        words = texts.find_words(part, texts.ALPHANUMERIC)
        hashes = texts.word_hashes(part, words)
        for k, item in enumerate(table.column("item_id").slice(part.first, part.last - part.first).to_pylist()):
            found.setdefault(item, []).append(hashes[words.bounds[k]:words.bounds[k + 1]])
    terms = [np.unique(np.concatenate(rows)) for rows in found.values()]
    vocabulary = np.unique(np.concatenate([*terms, np.zeros(1, np.uint64)]))  # never empty: 0 is no word's hash
    return Queries(pa.array(list(found), table.schema.field("item_id").type),
                   [np.searchsorted(vocabulary, row) for row in terms], vocabulary)


class Counts(NamedTuple):
    """Query terms of some texts: ``times[k]`` times term ``term[k]`` in text ``owner[k]``."""

    lengths: np.ndarray  # all terms of each text
    owner: np.ndarray
    term: np.ndarray
    times: np.ndarray


def count_terms(part: texts.Slice, vocabulary: np.ndarray) -> Counts:
    words = texts.find_words(part, texts.ALPHANUMERIC)
    hashes, lengths = texts.word_hashes(part, words), np.diff(words.bounds)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    owner = np.repeat(np.arange(len(lengths)), lengths)[known]
    keys, times = np.unique(owner * len(vocabulary) + place[known], return_counts=True)
    return Counts(lengths, keys // len(vocabulary), keys % len(vocabulary), times)


class Statistics(NamedTuple):
    """Over all documents: those with any term, their terms with repeats, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray


def gather_statistics(docs: DataFrame, vocabulary: np.ndarray) -> Statistics:
    """One pass over the documents; each task sends on one number per query term."""
    shared, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary)

    def run(batches):
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for part in texts.text_slices(batch.column(0)):
                found = count_terms(part, shared.value)
                total[:size] += np.bincount(found.term, minlength=size)
                total[size:] += np.count_nonzero(found.lengths), found.lengths.sum()
        yield pa.record_batch({"place": pa.array(np.flatnonzero(total)), "number": pa.array(total[total > 0])})

    total = [0] * (size + 2)
    for row in (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "place long, number long")
                .groupBy("place").agg(F.sum("number").alias("number")).collect()):
        total[row.place] = row.number
    *holding, documents, terms = total
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding]
    return Statistics(documents, terms, np.array(weights, np.int64))


def pair_terms(terms: np.ndarray, weights: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint pairs, the rarest terms together, as they seldom meet; an odd one out is paired with itself."""
    ranked = terms[np.argsort(-weights[terms], kind="stable")].tolist()
    return list(zip(ranked[::2], [*ranked[1::2], *ranked[-1:]]))


class Index(NamedTuple):
    """Documents and impacts by term: those of term t start at bounds[t]."""

    bounds: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    highest: np.ndarray
    size: int

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        run = slice(self.bounds[term], self.bounds[term + 1])
        return self.documents[run], self.impacts[run]


def build_index(owner: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int, vocabulary: int) -> Index:
    order = np.lexsort((owner, term))
    highest = np.zeros(vocabulary, np.int64)
    np.maximum.at(highest, term, impact)
    return Index(np.searchsorted(term[order], np.arange(vocabulary + 1)), owner[order], impact[order], highest, size)


def bound_pairs(index: Index, pairs: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """The most that each pair of terms adds to any document of the index."""
    most, impact_of = {}, np.zeros(index.size, np.int64)
    for a, b in pairs:
        most[a, b] = int(max(index.highest[a], index.highest[b]))
        if a != b and index.highest[a] and index.highest[b]:
            documents, impacts = index.postings(a)
            impact_of[documents] = impacts
            others, more = index.postings(b)
            both = impact_of[others] > 0
            if both.any():
                most[a, b] = max(most[a, b], int((impact_of[others] + more)[both].max()))
            impact_of[documents] = 0
    return most


def search(index: Index, pairs: list[tuple[int, int]], most: dict[tuple[int, int], int],
           least: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of all documents that score at least ``least`` and above 0."""
    pairs = sorted((pair for pair in pairs if most[pair]), key=most.__getitem__)
    reach = np.cumsum([most[pair] for pair in pairs])
    needless = int(np.searchsorted(reach, least))  # these pairs alone stay below ``least``
    scores = np.zeros(index.size, np.int64)
    for pair in pairs[needless:]:
        for term in set(pair):
            documents, impacts = index.postings(term)
            scores[documents] += impacts
    found = np.flatnonzero(scores)
    for k in range(needless - 1, -1, -1):
        found = found[scores[found] + reach[k] >= least]
        if not len(found):
            break
        for term in set(pairs[k]):
            documents, impacts = index.postings(term)
            if len(documents):
                at = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
                scores[found] += np.where(documents[at] == found, impacts[at], 0)
    found = found[scores[found] >= least]
    return found, scores[found]


class Leaders:
    """The best documents of every query so far."""

    def __init__(self, queries: int, best: int):
        self.best = best
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries

    def least(self, query: int) -> int:
        """The score that a further document needs at least."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.best else 1

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids[query], ids)), np.concatenate((self.scores[query], scores))
        order = np.lexsort((ids, -scores))[:self.best]
        self.ids[query], self.scores[query] = ids[order], scores[order]


def _impacts(found: Counts, totals: Statistics) -> np.ndarray:
    # Python integers: the product can exceed 64 bits in a large corpus.
    damping = np.array([10 + 90 * n * totals.documents // max(totals.terms, 1) for n in found.lengths.tolist()], np.int64)
    return totals.weights[found.term] * (10 ** 9 * found.times // (1000 * found.times + 8 * damping[found.owner]))


def search_documents(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of each task for every query."""
    totals = gather_statistics(docs, queries.vocabulary)
    pairs = [pair_terms(terms, totals.weights) for terms in queries.terms]
    shared = docs.sparkSession.sparkContext.broadcast((queries, totals, pairs))
    item_kind, doc_kind = queries.ids.type, texts.arrow_type(docs, "doc_id")

    def run(batches):
        queries, totals, pairs = shared.value
        leaders, distinct = Leaders(len(pairs), best), {pair for row in pairs for pair in row}
        for ids, owner, term, impact in _stretches(batches, queries.vocabulary, totals):
            index = build_index(owner, term, impact, len(ids), len(queries.vocabulary))
            most = bound_pairs(index, distinct)
            for query, row in enumerate(pairs):
                found, scores = search(index, row, most, leaders.least(query))
                if len(found):
                    leaders.add(query, ids[found], scores)
        counts = np.array([len(row) for row in leaders.ids], int)
        ids = np.concatenate([*leaders.ids, np.zeros(0, np.int64)])
        yield pa.record_batch({
            "item_id": queries.ids.take(pa.array(np.repeat(np.arange(len(counts)), counts))),
            "doc_id": pa.array(ids, mask=ids == NO_ID).cast(doc_kind),
            "score": pa.array(np.concatenate([*leaders.scores, np.zeros(0, np.int64)]))})

    item_id = "string" if pa.types.is_string(item_kind) else "long"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"item_id {item_id}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")


def _stretches(batches, vocabulary: np.ndarray, totals: Statistics):
    """(doc_ids, owner, term, impact) of some documents at a time, numbered from 0."""
    held, ids, postings = [], [], 0
    for batch in batches:
        for part in texts.text_slices(batch.column("text")):
            found = count_terms(part, vocabulary)
            held.append((found.owner + sum(map(len, ids)), found.term, _impacts(found, totals)))
            own = batch.column("doc_id").slice(part.first, part.last - part.first)
            ids.append(pc.fill_null(own.cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False))
            postings += len(found.term)
            if postings >= STRETCH_POSTINGS:
                yield np.concatenate(ids), *map(np.concatenate, zip(*held))
                held, ids, postings = [], [], 0
    if held:
        yield np.concatenate(ids), *map(np.concatenate, zip(*held))


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents for every item, fewer if fewer share a term.

    Every whole text is searched.  A document's score is the sum, over the
    item's distinct terms, of a weight that falls with the number of documents
    holding the term and a factor that rises with its repeats in the document
    and falls with the document's length.  Equal scores rank by doc_id, null
    last.  Documents that repeat a doc_id are ranked one by one.  Items are
    taken in blocks of bounded size; those without terms have no rows.
    """
    items = items.select(F.col("item_id"), F.col("text").cast("string").alias("text"))
    if items.schema["item_id"].dataType.typeName() != "string":
        items = items.withColumn("item_id", F.col("item_id").cast("long"))
    blocks = max(1, -(-items.count() // QUERIES_AT_ONCE))
    found = None
    for block in range(blocks):
        queries = read_queries(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        part = search_documents(docs, queries, best)
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def answer_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
