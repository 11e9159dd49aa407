"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last returns their tokens.  Between stages
the documents are written as Parquet to the session's shared folder, so a
lost executor costs no more than part of a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.llm import decontamination, near_copies, secrets, tokens, toxicity
from leaguestat.session import new_run_dir

LEAST_TOXIC = 0.3
PERCENT_ALIKE = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model, fitted to the labelled ones, rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(docs, labels, "toxic")
    scored = toxicity.with_score(docs, model, docs.columns, "_toxicity")
    return scored.filter(F.col("_toxicity") < LEAST_TOXIC).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies, the one with the smallest id."""
    dropped = near_copies.group_near_copies(docs, PERCENT_ALIKE).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that repeat ten words in a row of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_passages(docs, items).filter(F.size("spans") > 0).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.remove_secrets(docs, secrets.train(secrets.example_findings(spark)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids): the token ids of every document."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tokens.encode_documents(docs, rank_file, decode=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", remove_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``; return the tokens."""
    docs, run_dir = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{run_dir}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
