"""Groups of near-copies among all documents, confirmed on whole texts.

A text's set holds its distinct runs of five words.  Candidates come from a
Hamming join over MinHash signatures of b-bit symbols.  The signature is split
into chunks; two signatures that differ in fewer than twice as many symbols as
there are chunks differ in at most one symbol of some chunk (pigeonhole), so
each chunk is indexed once for every symbol that may be wrong, leaving that
symbol out.  The lower the threshold, the more chunks there are: texts as alike
as the threshold miss every such key with a chance below 1 in MISSED_ONE_IN.

Texts with equal sets are folded into one before the join, and the texts of a
bucket are tied to its smallest id instead of to each other, so a group of any
size costs rows in proportion to its size.  Ties only gather texts that may be
alike.  Each gathering is then compared on full sets, in blocks of bounded
size, and only links that confirm count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.functions.graph import connected_components
from leaguestat.llm import texts
from leaguestat.session import shared_dir

SHINGLE_WORDS = 5
PERCENT_ALIKE = 85
MISSED_ONE_IN = 30_000
CHUNK_SYMBOLS = 6
SYMBOL_BITS = 16
BLOCK_SHINGLES = 1_000_000  # shingles of one gathering that a task holds, give or take a text


def count_chunks(percent: int) -> int:
    """Chunks that a signature needs for texts ``percent`` alike."""
    same = percent / 100
    missed = 1 - same ** CHUNK_SYMBOLS - CHUNK_SYMBOLS * same ** (CHUNK_SYMBOLS - 1) * (1 - same)
    return math.ceil(math.log(MISSED_ONE_IN) / -math.log(missed)) if missed > 0 else 1


def multipliers(count: int) -> np.ndarray:
    """Odd numbers, each of which makes another hash function."""
    return texts.mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(part: texts.Slice) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles.

    A text of fewer words than a shingle has its whole word sequence as one;
    a text without words has none.
    """
    words = texts.find_words(part, texts.NOT_SPACE)
    hashes = texts.word_hashes(part, words)
    runs = texts.sequence_hashes(hashes, SHINGLE_WORDS)
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= SHINGLE_WORDS:
            sets.append(np.unique(runs[first:last - SHINGLE_WORDS + 1]))
        else:
            sets.append(texts.sequence_hashes(hashes[first:last], last - first) if last > first else runs[:0])
    return sets


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """SYMBOL_BITS bits of the smallest of the shingles' hashes, under the hash function of each factor."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[first:first + 4096, None] * factors).min(0), out=least)
    return (texts.mix(least) >> np.uint64(64 - SYMBOL_BITS)).astype(np.int32)


def sketch(docs: DataFrame, chunks: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature): two hashes stand for the whole set."""
    factors = multipliers(chunks * CHUNK_SYMBOLS)

    def run(part: texts.Slice, _: pa.Array) -> list:
        sets = shingle_sets(part)
        totals = [np.array([texts.mix(s + salt).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                  for salt in factors[:2]]
        symbols = pa.FixedSizeListArray.from_arrays(np.concatenate([signature(s, factors) for s in sets]), len(factors))
        return [np.array([len(s) for s in sets], np.int64), *totals, symbols.cast(pa.list_(pa.int32()))]

    return texts.map_texts(docs, ["doc_id"], "n_shingles long, set_a long, set_b long, signature array<int>", run)


def candidate_ties(signatures: DataFrame, chunks: int) -> DataFrame:
    """(src, dst): each document tied to the smallest id of every bucket it is in."""
    keys = []
    for chunk in range(chunks):
        symbols = [F.col("signature")[chunk * CHUNK_SYMBOLS + k] for k in range(CHUNK_SYMBOLS)]
        for wrong in range(CHUNK_SYMBOLS):
            kept = symbols[:wrong] + symbols[wrong + 1:]
            keys.append(F.xxhash64(F.lit(chunk * CHUNK_SYMBOLS + wrong), *kept))
    entries = signatures.select("doc_id", F.explode(F.array(*keys)).alias("bucket"))
    shared = (entries.groupBy("bucket").agg(F.min("doc_id").alias("dst"), F.max("doc_id").alias("last"))
              .filter(F.col("dst") < F.col("last")).drop("last"))
    return (entries.join(shared, "bucket").filter(F.col("doc_id") != F.col("dst"))
            .select(F.col("doc_id").alias("src"), "dst").distinct())


def confirmed_links(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Positions of linked texts, enough of them to join all that are linked.

    ``sides`` 0 and 1 compare across only; a single side compares within.
    Texts already joined are not compared again.
    """
    order = np.lexsort((ids, sides))
    sizes = np.array([len(sets[k]) for k in order])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    codes = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1]
    marked = np.zeros(codes.max() + 1, np.int32)
    second = int(np.searchsorted(sides[order], 1)) if sides.min() != sides.max() else 0
    group, links = np.arange(len(order)), []
    for k in range(second or len(order) - 1):
        first = max(second, k + 1)
        if (group[first:] == group[k]).all():
            continue
        own = codes[bounds[k]:bounds[k + 1]]
        marked[own] = 1
        both = np.add.reduceat(marked[codes[bounds[first]:]], bounds[first:-1] - bounds[first])
        marked[own] = 0
        alike = 100 * both >= percent * (sizes[k] + sizes[first:] - both)
        for other in np.flatnonzero(alike) + first:
            if group[other] != group[k]:
                group[group == group[other]] = group[k]
                links.append((int(order[k]), int(order[other])))
    return links


def confirm(docs: DataFrame, gathered: DataFrame, percent: int) -> DataFrame:
    """(src, dst) links between texts of one gathering, checked on full sets.

    ``gathered`` has doc_id, n_shingles and family.  A family too large for
    one task is cut into blocks, and every two of its blocks meet in a task.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        sets = [s for chunk in table.column("text").chunks for part in texts.text_slices(chunk)
                for s in shingle_sets(part)]
        ids = table.column("doc_id")
        block = table.column("block").to_numpy()
        rank = np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"))
        links = confirmed_links(rank, (block != block.min()).astype(int), sets, percent)
        return pa.table({"src": ids.take(pa.array([a for a, _ in links], pa.int64())),
                         "dst": ids.take(pa.array([b for _, b in links], pa.int64()))})

    blocks = gathered.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = (gathered.join(blocks, "family")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("doc_id", "family", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    return (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(placed, "doc_id")
            .groupBy("family", "low", "high").applyInArrow(run, f"src {id_type}, dst {id_type}"))


def group_near_copies(docs: DataFrame, percent: int = PERCENT_ALIKE) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked when their sets are at least ``percent`` % alike (Jaccard).
    ``component_id`` is the smallest doc_id that links lead to.  Texts without
    words, null texts and rows without a doc_id are linked with nothing; the
    latter have no component and are kept.  Repeated rows share a component.
    """
    shared_dir(docs.sparkSession)
    chunks = count_chunks(percent)
    sketches = sketch(docs, chunks).checkpoint(eager=True)
    set_key = ["n_shingles", "set_a", "set_b"]
    linkable = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # Equal sets are one class, named by its smallest id.
    classes = linkable.groupBy(*set_key).agg(F.min(F.struct("doc_id", "signature")).alias("first")).select(
        *set_key, F.col("first.doc_id").alias("class_id"), F.col("first.signature").alias("signature"))
    classes = classes.checkpoint(eager=True)
    ties = candidate_ties(classes.select(F.col("class_id").alias("doc_id"), "signature"), chunks)
    families = connected_components(ties).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    sizes = classes.select(F.col("class_id").alias("doc_id"), "n_shingles")
    linked = connected_components(confirm(docs, families.join(sizes, "doc_id"), percent))
    named = classes.drop("signature").join(
        linked.select(F.col("node").alias("class_id"), "component"), "class_id", "left").select(
        *set_key, F.coalesce("component", "class_id").alias("component_id"))
    grouped = sketches.drop("signature").join(named, set_key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"),
                          F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every document, and whether it is the one of its group to keep."""
    return group_near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
