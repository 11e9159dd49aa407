"""Product codes of vectors: sixteen small codebooks replace the components.

Every vector is cut into equal parts, and each part is named by the nearest
entry of its position's codebook.  The codebooks are fitted by k-means over all
vectors.  Each task keeps its vectors' parts in metric trees (see
``leaguestat.llm.balls``), built once and read again in every round, and sends
on only one sum per codebook entry.
"""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.functions.ordering import null_safe_join
from leaguestat.llm.balls import grow, nearest, tally
from leaguestat.session import shared_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
BLOCK_ROWS = 16_384  # vectors in one set of trees
LARGEST = 1 << 25  # scaled component up to which squared distances fit 64 bits


def to_integers(components: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down."""
    scaled = np.floor(components.astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of 0")
    return scaled.astype(np.int64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, label) of the rows whose vector has finite components only."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding", "label").filter(F.col("embedding").isNotNull() & ~bad)


def build_blocks(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """Vectors in blocks of bounded size: their ids, their labels and one tree per part position."""
    def blocks(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= BLOCK_ROWS:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    def run(batches):
        for block in blocks(batches):
            values = to_integers(block.column("embedding").flatten().to_numpy(zero_copy_only=False))
            points = values.reshape(len(block), parts, width // parts)
            trees = [grow(np.ascontiguousarray(points[:, part])) for part in range(parts)]
            whole = pa.array([0, len(block)], pa.int32())
            yield pa.record_batch({"vec_id": pa.ListArray.from_arrays(whole, block.column("vec_id")),
                                   "label": pa.ListArray.from_arrays(whole, block.column("label")),
                                   "trees": pa.array([pickle.dumps(trees)], pa.binary())})

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    return vectors.filter(F.size("embedding") == width).mapInArrow(
        run, f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, trees binary")


def improve(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round of k-means: every used entry moves to the mean of its parts, rounded down."""
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches):
        total, number = np.zeros(codebooks_shape, np.int64), np.zeros(codebooks_shape, np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    more = tally(tree, shared.value[part])
                    total[part] += more[0]
                    number[part] += more[1][:, None]
        used = np.flatnonzero(number)
        yield pa.record_batch({"place": pa.array(used), "total": pa.array(total.ravel()[used]),
                               "number": pa.array(number.ravel()[used])})

    codebooks_shape = codebooks.shape
    sums = blocks.select("trees").mapInArrow(run, "place long, total long, number long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("number").alias("number"))
    moved = codebooks.copy().ravel()
    for row in sums.collect():  # one row per number in the codebooks
        moved[row.place] = row.total // row.number
    return moved.reshape(codebooks.shape)


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error) of every vector: its entries as hexadecimal pairs, and their squared distance."""
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches):
        for batch in batches:
            for k, trees in enumerate(batch.column("trees")):
                codes, error = [], 0
                for tree, entries in zip(pickle.loads(trees.as_py()), shared.value):
                    codes.append(nearest(tree, entries))
                    gap = np.empty(len(codes[-1]), np.int64)
                    gap[tree.order] = np.square(tree.points - entries[codes[-1][tree.order]]).sum(axis=1)
                    error = error + gap
                text, width = np.stack(codes, 1).astype(np.uint8).tobytes().hex(), 2 * len(codes)
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id")[k].values, "label": batch.column("label")[k].values,
                    "code": pa.array([text[at:at + width] for at in range(0, len(text), width)], pa.string()),
                    "error": pa.array(error)})

    kinds = {name: blocks.schema[name].dataType.elementType.simpleString() for name in ("vec_id", "label")}
    return blocks.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks) of a table of vectors (vec_id, embedding, label).

    The codebooks start as the parts of the vectors with the smallest ids; with
    fewer vectors than ``entries`` they are shorter.  Left out are vectors that
    are null, hold a null or non-finite component, or differ in length from the
    one with the smallest id.  Rows with equal or null ids are coded one by
    one, and null ids start no codebook.  Without vectors there are no codes.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits name at most 256 entries")
    shared_dir(vectors.sparkSession)
    usable = usable_vectors(vectors)
    first = usable.filter(F.col("vec_id").isNotNull()).orderBy("vec_id", "embedding").limit(entries).collect()
    width = len(first[0].embedding) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = [row.embedding for row in first if len(row.embedding) == width] or [[0.0] * width]
    codebooks = to_integers(np.array(start)).reshape(-1, parts, width // parts).transpose(1, 0, 2).copy()
    blocks = build_blocks(usable, width, parts).checkpoint(eager=True)
    for _ in range(rounds):
        codebooks = improve(blocks, codebooks)
    return encode(blocks, codebooks), codebooks


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings with their errors, also summed by label, and a digest of the codebooks."""
    codes, codebooks = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = codes.checkpoint(eager=True)
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return null_safe_join(codes, by_label, ["label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
