"""History sync as a stream of stored API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguestat.operators import sync as S
from leaguestat.session import new_run_dir
from leaguestat.sources.buckets import BucketedTable
from leaguestat.sources.tables import SCHEMAS, read_table
from leaguestat.streaming.common import batch_folder, run_to_end, table_stream, write_batch

#: Players as of the last batch; ``before`` keeps the first text of those that changed.
CURRENT_SCHEMA = T.StructType([*SCHEMAS["players"].fields, T.StructField("changed", T.BooleanType()),
                               T.StructField("before", T.StringType())])
NEWEST_SCHEMA = "player_id string, fetched_at timestamp_ntz, new_text string, batch int, bucket int"


def refresh_histories_stream(spark: SparkSession, players: DataFrame, source: str, work: str,
                             max_files: int | None = None) -> DataFrame:
    """Apply responses as they arrive; return the refreshed players.

    The players lie in buckets of rating ids.  Every batch writes its failures
    and logs the newest good response of each player it names, by bucket.  It
    reads only the buckets it names, and rewrites those in which a history
    really changed.  The log decides which response is newest, so a late one
    never replaces a newer one, and a replayed batch finds nothing to change.
    """
    table = BucketedTable(spark, f"{work}/players", CURRENT_SCHEMA, "player_id")
    if not table.exists():
        table.write(players.withColumns({"changed": F.lit(False), "before": F.lit(None).cast("string")}), "start")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = S.parse_history_responses(batch).persist()
        write_batch(S.history_refresh_failures(parsed, players), f"{work}/failures", batch_id)
        S.newest_good_histories(parsed).withColumn("bucket", table.bucket()).hint("rebalance", "bucket") \
            .write.mode("overwrite").partitionBy("bucket").parquet(batch_folder(f"{work}/newest", batch_id))
        parsed.unpersist()
        log = spark.read.schema(NEWEST_SCHEMA).parquet(f"{work}/newest")
        arrived = log.filter(F.col("batch") == batch_id)
        # At most one value per bucket: only those folders are read.
        named = [row.bucket for row in arrived.select("bucket").distinct().collect()]
        if named:
            known = log.filter(F.col("bucket").isin(named) & (F.col("batch") <= batch_id))
            best = known.join(arrived.select("player_id"), "player_id", "left_semi").groupBy("player_id").agg(
                F.max(F.struct("fetched_at", "new_text")).alias("_best")).select("player_id", "_best.*")
            table.update(_refreshed(table.read(named), best), "_new", f"{batch_id:012d}")

    run_to_end(table_stream(spark, source, "history_responses", max_files), handle, f"{work}/checkpoint")
    return table.read().select("id", "fio", "player_id", "team_id", "tournaments", "changed")


def _refreshed(current: DataFrame, newest: DataFrame) -> DataFrame:
    """The current players with newer texts; ``_new`` marks the rows whose text is another now."""
    applied = current.join(newest, "player_id", "left")
    text = F.when(F.col("fetched_at").isNull(), F.col("tournaments")).otherwise(F.col("new_text"))
    first = F.when(F.col("changed"), F.col("before")).otherwise(F.col("tournaments"))
    changed = ~text.eqNullSafe(first)
    return applied.select("id", "fio", "player_id", "team_id", text.alias("tournaments"), changed.alias("changed"),
                          F.when(changed, first).alias("before"), (~text.eqNullSafe(F.col("tournaments"))).alias("_new"))


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The stream over the stored responses of a folder of tables."""
    players = read_table(spark, folder, "players")
    return refresh_histories_stream(spark, players, folder, work or new_run_dir(spark, "history_stream"))
