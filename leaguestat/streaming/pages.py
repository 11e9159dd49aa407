"""New and changed pages detected as fetches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguestat.operators import harvest
from leaguestat.session import new_run_dir
from leaguestat.streaming.common import batch_folder, read_batches, run_to_end, table_stream, write_batch

URL_BUCKETS = 64
LOG_SCHEMA = "url string, fetched_at timestamp_ntz, digest string, batch int, bucket int"


def judge_fetches(log: DataFrame) -> DataFrame:
    """'new' / 'changed' for (url, fetched_at, digest) rows, by fetched_at order."""
    fetches = log.select("url", "fetched_at", F.col("digest").alias("_digest")).distinct()
    return harvest.judge_fetches(fetches)


def page_change_stream(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Judge arriving fetches against the content log of their url.

    Every batch appends (url, fetched_at, content digest) to a log bucketed
    by url hash, then re-judges only the urls it touched over their whole
    log, reading only their buckets, so a fetch
    arriving late is placed by fetched_at and its successor is re-judged.
    The answer for a url is its judgement from the last batch touching it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        digests = batch.select("url", "fetched_at", F.sha2("html", 256).alias("digest"),
                               F.pmod(F.xxhash64("url"), F.lit(URL_BUCKETS)).cast("int").alias("bucket")).distinct()
        # Adaptive execution splits a bucket too large for one task.
        digests.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket") \
            .parquet(batch_folder(f"{work}/log", batch_id))
        written = spark.read.schema(LOG_SCHEMA).parquet(f"{work}/log")
        digests = written.filter(F.col("batch") == batch_id)
        # At most URL_BUCKETS values: only those folders of the log are read.
        buckets = [r["bucket"] for r in digests.select("bucket").distinct().collect()]
        if not buckets:
            return
        log = written.filter(F.col("bucket").isin(buckets) & (F.col("batch") <= batch_id))
        touched = digests.select("url").distinct()
        write_batch(judge_fetches(log.join(touched, "url", "left_semi")), f"{work}/judged", batch_id)

    run_to_end(table_stream(spark, source, "fetched_pages", max_files), handle, f"{work}/checkpoint")
    return current_changes(spark, work)


def current_changes(spark: SparkSession, work: str) -> DataFrame:
    """New and changed fetches as judged by the last batch touching each url."""
    judged = read_batches(spark, f"{work}/judged")
    if judged is None:
        return spark.createDataFrame([], "url string, fetched_at timestamp_ntz, kind string")
    last = judged.groupBy("url").agg(F.max("batch").alias("batch"))
    return judged.join(last, ["url", "batch"]).select("url", "fetched_at", "kind")


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The stream over the stored page fetches of a folder of tables."""
    return page_change_stream(spark, folder, work or new_run_dir(spark, "page_stream"))
