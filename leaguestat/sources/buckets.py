"""Tables kept in hash buckets, where a change rewrites only the buckets it touches.

Every write goes to a version folder with one folder per bucket.  One publish
record then names, for every bucket, the version that holds it, so buckets
without a change stay where they are, and readers see all of a change or none
of it.  Superseded folders are left in place for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguestat.sources.storage import publish_parts, published_parts

BUCKETS = 64


class BucketedTable:
    """The table at ``root``, dealt out by the hash of ``key``.

    ``buckets`` counts for a new table; an existing one keeps its own number.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.versions = published_parts(spark, self.root) or {}
        self.buckets = len(self.versions) or buckets

    def exists(self) -> bool:
        return bool(self.versions)

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows, or only those of some buckets."""
        wanted = range(self.buckets) if buckets is None else sorted(buckets)
        paths = [f"{self.root}/version={self.versions[str(k)]}/bucket={k}" for k in wanted if self.versions.get(str(k))]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, version: str) -> None:
        """Replace the whole table."""
        self._replace(rows, version, range(self.buckets))

    def update(self, rows: DataFrame, changed: str, version: str) -> list[int]:
        """Rewrite the buckets in which the flag column ``changed`` marks a row; return their numbers.

        ``rows`` must hold every row of those buckets.  Without a marked row
        nothing is written.  A table that does not exist yet is written whole.
        """
        touched = [row.bucket for row in rows.filter(changed).select(self.bucket().alias("bucket")).distinct().collect()]
        if touched:
            wanted = touched if self.exists() else range(self.buckets)
            self._replace(rows.filter(self.bucket().isin(list(wanted))), version, wanted)
        return sorted(touched)

    def _replace(self, rows: DataFrame, version: str, buckets: Iterable[int]) -> None:
        folder = f"{self.root}/version={version}"
        # Adaptive execution splits a bucket too large for one task.
        (rows.select(*self.schema.names, self.bucket().alias("bucket")).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(folder))
        schema = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        held = {row.bucket for row in self.spark.read.schema(schema).parquet(folder).select("bucket").distinct().collect()}
        self.versions = self.versions | {str(k): version if k in held else "" for k in buckets}
        publish_parts(self.spark, self.root, self.versions)
