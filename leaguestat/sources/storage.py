"""Table snapshots on plain Parquet.

Parquet has no MERGE, so every write goes to a new snapshot folder below the
table's root, and a one-line record in ``_published`` then makes it the
current one.  Readers take the newest published snapshot, so a job never
overwrites the data it is reading, and a half-written snapshot is never
seen.  A snapshot named by the caller (a batch id) is replaced on retry,
which makes replays harmless.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS_RECORD = "published_at string, parts map<string, string>"


def new_snapshot_id() -> str:
    """A sortable, unique snapshot name (UTC time plus a random suffix)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def snapshot_path(table_root: str, snapshot_id: str) -> str:
    """Folder of one snapshot below a table's root."""
    return f"{table_root.rstrip('/')}/snapshot={snapshot_id}"


def write_snapshot(df: DataFrame, table_root: str, snapshot_id: str | None = None,
                   publish: bool = True) -> str:
    """Write ``df`` as a snapshot of the table at ``table_root``; return its path.

    With a caller-given ``snapshot_id`` the write replaces that snapshot, so
    a retried batch rewrites its own files instead of adding a second copy.
    """
    sid = snapshot_id or new_snapshot_id()
    path = snapshot_path(table_root, sid)
    df.write.mode("overwrite" if snapshot_id else "errorifexists").parquet(path)
    if publish:
        publish_snapshot(df.sparkSession, table_root, sid)
    return path


def publish_snapshot(spark: SparkSession, table_root: str, snapshot_id: str) -> None:
    """Record ``snapshot_id`` as the table's newest snapshot."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    record = spark.createDataFrame([(stamp, snapshot_id)], "published_at string, snapshot string")
    record.coalesce(1).write.mode("append").json(f"{table_root.rstrip('/')}/_published")


def publish_parts(spark: SparkSession, root: str, parts: dict[str, str]) -> None:
    """Make ``parts`` (name to version) what readers of ``root`` see from now on, all of them at once.

    One record holds them all, in one file: a stop before it appears leaves the
    parts published before.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    record = spark.createDataFrame([(stamp, parts)], PARTS_RECORD)
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_published")


def published_parts(spark: SparkSession, root: str) -> dict[str, str] | None:
    """The parts published last, or None when there are none yet."""
    try:
        log = spark.read.schema(PARTS_RECORD).json(f"{root.rstrip('/')}/_published")
        row = log.orderBy(F.desc("published_at")).first()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return dict(row["parts"]) if row else None


def latest_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest published snapshot, or None when there is none."""
    try:
        log = spark.read.schema("published_at string, snapshot string").json(f"{table_root.rstrip('/')}/_published")
        row = log.orderBy(F.desc("published_at")).select("snapshot").first()
    except Exception as exc:  # no snapshot published yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return snapshot_path(table_root, row["snapshot"]) if row else None


def read_latest(spark: SparkSession, table_root: str, schema=None) -> DataFrame | None:
    """The newest published snapshot of a table, or None when there is none."""
    path = latest_snapshot(spark, table_root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def append_rows(df: DataFrame, table_root: str, batch_id: str) -> str:
    """Append a batch of new rows to a table kept as batch folders.

    The batch folder is replaced on retry, so an append happens once.
    """
    path = f"{table_root.rstrip('/')}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_json_lines(records: DataFrame, folder: str) -> str:
    """Write one JSON object per line (a string column named ``record``), gzipped.

    Records repeat their keys, and those of wide tables are mostly null, so
    they shrink to a small part of their size.
    """
    records.select("record").write.mode("overwrite").text(folder, compression="gzip")
    return folder
