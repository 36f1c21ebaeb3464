"""A folder holding the history, the current snapshot and the quarantine.

Layout below ``root``::

    exposure_events/load_id=<folder>/event_date=YYYY-MM-DD/...   history, one folder per load
    exposures_current/load=<folder>/...        one full snapshot per load
    quarantined_files/load_id=<folder>/...     dead letters, one folder per load
    _commits/load=<load_id>/...                one JSON record per committed load

``<folder>`` is the load id plus a token of the store object that wrote it, so
a load retried after a crash writes fresh folders and never replaces files; the
commit record names the folder that counts.

A load writes history and quarantine rows tagged with its ``load_id``, then a
new snapshot folder, and commits last by writing its record. Readers only see
rows of committed loads and the snapshot of the latest commit, so a load that
dies half-way leaves nothing visible and can simply run again; a load whose
record exists is not applied twice. Nothing is ever overwritten in place.

The store may start from existing tables (``base_history``, ``base_current``,
``base_quarantine``): they are read, never copied or modified.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposure_lake.functions.timecols import to_utc
from exposure_lake.operators.merge import CURRENT_COLUMNS
from exposure_lake.schema import EXPOSURE_EVENTS, EXPOSURES_CURRENT, QUARANTINED_FILES

HISTORY_COLUMNS = [f.name for f in EXPOSURE_EVENTS.fields]
QUARANTINE_COLUMNS = [f.name for f in QUARANTINED_FILES.fields]

_HISTORY_STORED = T.StructType(EXPOSURE_EVENTS.fields + [T.StructField("load_id", T.StringType()),
                                                         T.StructField("event_date", T.DateType())])
_QUARANTINE_STORED = T.StructType(QUARANTINED_FILES.fields + [T.StructField("load_id", T.StringType())])

_COMMIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("batch_time", T.TimestampType()), T.StructField("stats", T.StringType()),
])


def _folder_of(commit: dict) -> str:
    return json.loads(commit["stats"]).get("folder", commit["load_id"])


class ExposureStore:
    def __init__(self, spark: SparkSession, root: str, base_history: str | None = None,
                 base_current: str | None = None, base_quarantine: str | None = None):
        self.spark = spark
        self.root = root
        self.base_history = base_history
        self.base_current = base_current
        self.base_quarantine = base_quarantine
        self._base_max: int | None = None
        self._commits: list[dict] | None = None
        self.new_attempt()

    def new_attempt(self) -> None:
        """Let loads from now on write to new folders, so what a failed attempt left is not in the way."""
        self.token = uuid.uuid4().hex[:8]

    # paths -----------------------------------------------------------------
    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    # commits ---------------------------------------------------------------
    def commits(self) -> list[dict]:
        """Committed loads in commit order (small metadata, one row per load).

        Read once per store object and kept up to date by its own commits; the
        store assumes a single writer.
        """
        if self._commits is None:
            self._commits = [r.asDict() for r in self.load_records().orderBy("seq").collect()]
        return list(self._commits)

    def load_records(self) -> DataFrame:
        """One row per committed load; ``stats`` is the JSON text of its statistics."""
        path = self._p("_commits")
        if not self._exists(path):
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)
        return self.spark.read.schema(_COMMIT_SCHEMA).json(path)

    def committed_load(self, load_id: str) -> dict | None:
        for c in self.commits():
            if c["load_id"] == load_id:
                return c
        return None

    def _commit(self, load_id: str, batch_time: dt.datetime, stats: dict) -> None:
        seq = len(self.commits()) + 1
        rec = self.spark.createDataFrame(
            [(load_id, seq, batch_time, json.dumps(stats, sort_keys=True))], _COMMIT_SCHEMA)
        rec.coalesce(1).write.mode("errorifexists").json(self._p("_commits", f"load={self.folder(load_id)}"))
        self._commits = None

    # reads -----------------------------------------------------------------
    def history(self, since: dt.datetime | None = None) -> DataFrame:
        """Stored history: the base table plus rows of committed loads.

        History folders are partitioned by load and date, so only committed
        loads are read. ``since`` keeps events from that time on and skips the
        folders of earlier dates; pass it to reports with a time window.
        """
        parts = []
        recent = F.lit(True) if since is None else F.col("timestamp") >= F.lit(since)
        dated = F.lit(True) if since is None else F.col("event_date") >= F.lit(to_utc(since).date())
        if self.base_history:
            parts.append(self.spark.read.schema(EXPOSURE_EVENTS).parquet(self.base_history).filter(recent))
        loads = [_folder_of(c) for c in self.commits()]
        path = self._p("exposure_events")
        if loads and self._exists(path):
            own = (self.spark.read.schema(_HISTORY_STORED).parquet(path)
                   .filter(F.col("load_id").isin(*loads) & dated & recent).select(*HISTORY_COLUMNS))
            parts.append(own)
        if not parts:
            return self.spark.createDataFrame([], EXPOSURE_EVENTS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def folder(self, load_id: str) -> str:
        """The folder name of a load: the committed one, else this store object's own."""
        done = self.committed_load(load_id)
        if done is not None:
            return _folder_of(done)
        return f"{load_id}.{self.token}"

    def load_history(self, load_id: str) -> DataFrame:
        """History rows written by one load (committed or being committed)."""
        path = self._p("exposure_events", f"load_id={self.folder(load_id)}")
        return self.spark.read.schema(EXPOSURE_EVENTS).parquet(path).select(*HISTORY_COLUMNS)

    def snapshot_path(self, load_id: str) -> str:
        return self._p("exposures_current", f"load={self.folder(load_id)}")

    def current(self) -> DataFrame:
        """The snapshot of the latest committed load, else the base snapshot."""
        commits = self.commits()
        for c in reversed(commits):
            path = self._p("exposures_current", f"load={_folder_of(c)}")
            if self._exists(path):
                return self.spark.read.schema(EXPOSURES_CURRENT).parquet(path)
        if self.base_current:
            return self.spark.read.schema(EXPOSURES_CURRENT).parquet(self.base_current)
        return self.spark.createDataFrame([], EXPOSURES_CURRENT)

    def quarantine(self) -> DataFrame:
        parts = []
        if self.base_quarantine:
            parts.append(self.spark.read.schema(QUARANTINED_FILES).parquet(self.base_quarantine))
        loads = [_folder_of(c) for c in self.commits()]
        path = self._p("quarantined_files")
        if loads and self._exists(path):
            parts.append(self.spark.read.schema(_QUARANTINE_STORED).parquet(path)
                         .filter(F.col("load_id").isin(*loads)).select(*QUARANTINE_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], QUARANTINED_FILES)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def next_arrival_seq(self) -> int:
        """One past the largest stored ``arrival_seq``.

        Committed loads record their largest value, so only the base table is
        ever scanned, once per store object.
        """
        if self._base_max is None:
            self._base_max = -1
            if self.base_history:
                row = (self.spark.read.schema(EXPOSURE_EVENTS).parquet(self.base_history)
                       .agg(F.max("arrival_seq")).first())
                if row is not None and row[0] is not None:
                    self._base_max = int(row[0])
        own = [json.loads(c["stats"]).get("max_arrival_seq") for c in self.commits()]
        own = [int(x) for x in own if x is not None]
        return max([self._base_max, *own]) + 1

    # writes ----------------------------------------------------------------
    def write_load(self, load_id: str, batch_time: dt.datetime, history: DataFrame | None,
                   snapshot: DataFrame | None, quarantine: DataFrame | None, stats) -> dict:
        """Write one load's rows and commit it; a committed load is not written again.

        ``stats`` is a dict, or a callable run after the rows are written (so it
        can count from the written snapshot) that returns one.
        """
        done = self.committed_load(load_id)
        if done is not None:
            return json.loads(done["stats"])
        try:
            return self._write(load_id, batch_time, history, snapshot, quarantine, stats)
        except BaseException:
            self.new_attempt()
            raise

    def _write(self, load_id: str, batch_time: dt.datetime, history: DataFrame | None,
               snapshot: DataFrame | None, quarantine: DataFrame | None, stats) -> dict:
        folder = self.folder(load_id)
        timings = {"folder": folder}
        if history is not None:
            path = self._p("exposure_events", f"load_id={folder}")
            (history.select(*HISTORY_COLUMNS).withColumn("event_date", F.to_date("timestamp")).hint("rebalance", "event_date")
             .write.mode("errorifexists").partitionBy("event_date").parquet(path))
            top = self.spark.read.schema(EXPOSURE_EVENTS).parquet(path).agg(F.max("arrival_seq")).first()[0]
            if top is not None:
                timings["max_arrival_seq"] = int(top)
        rejected = 0
        if quarantine is not None:
            path = self._p("quarantined_files", f"load_id={folder}")
            quarantine.select(*QUARANTINE_COLUMNS).write.mode("errorifexists").parquet(path)
            rejected = self.spark.read.schema(QUARANTINED_FILES).parquet(path).count()
        if snapshot is not None:
            extras = [c for c in snapshot.columns if c.startswith("_")]
            started = time.monotonic()
            snapshot.select(*CURRENT_COLUMNS, *extras).write.mode("errorifexists").parquet(
                self._p("exposures_current", f"load={folder}"))
            timings["merge_ms"] = int((time.monotonic() - started) * 1000)
        if callable(stats):
            stats = stats()
        stats = {**stats, **timings, "quarantined": int(rejected)}
        self._commit(load_id, batch_time, stats)
        return stats
