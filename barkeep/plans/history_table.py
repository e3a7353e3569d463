"""The history table as a sequence of immutable versions.

Plain Parquet tables cannot delete rows, and overwriting a table that is being
read is refused, so every change writes new files next to the old ones and then
switches readers to them:

``<location>/data/<id>/part=<year>/``
    The rows of one year, taken from the key, sorted by it. An upsert rewrites
    only the years in which it changes a row; all others stay where they are.
``<location>/_commits/<n>.json``
    One record per version: its folders with the parts that count, its row
    counts, and what led to it (run ids, stream batches, a note). A record
    appears complete or not at all, and never replaces another one, so readers
    see whole versions only and of two writers one is refused.

The current version is also a view in Spark's catalog. Any other session finds
the table by that name, and with a shared metastore so does any other
application.

A version may *adopt* an existing Parquet folder (for example a table that a
previous system maintained) without copying it. Only folders that this process
wrote are ever deleted, and only once no version in use needs them.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep import workspace
from barkeep.functions.labels import key_year
from barkeep.operators.upsert import delete_matching
from barkeep.schemas import HISTORY_SCHEMA

PART = "part"
LOCATION_PROPERTY = "barkeep.location"
LOG_SCHEMA = "version long, runs array<long>, rows_kept long, rows_after long, batches array<string>, note string"


class ConcurrentCommit(Exception):
    """Another writer committed the same version number first."""


def _rows(folder: dict) -> int:
    return sum(folder["parts"].values()) if "parts" in folder else folder["rows"]


class HistoryTable:
    """The table at ``location``, called ``name`` in the catalog (``None``: not listed there).

    ``part`` derives a row's part from its key; it has to give few values. With
    ``buckets`` the table is instead bucketed and sorted by the key as a whole:
    joins on the key with an equally bucketed table then need no shuffle, but
    every change rewrites all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = "barkeep_bar_history",
        key: str = "pk",
        buckets: int | None = None,
        schema=HISTORY_SCHEMA,
        part: Callable[[Column], Column] = key_year,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = name
        self.key = key
        self.buckets = buckets
        self.schema = schema
        self.part = part
        self.columns = [f.name for f in schema.fields]
        self._made_here: set[str] = set()
        self._records: dict[str, dict] = {}
        #: The version last read, which the next change has to build on.
        self.read_version: int | None = None

    @classmethod
    def named(cls, spark: SparkSession, name: str, **options) -> HistoryTable:
        """The table that any session has registered as ``name``."""
        found = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == LOCATION_PROPERTY).first()
        if found is None:
            raise LookupError(f"{name} is not a history table")
        return cls(spark, found["value"], name, **options)

    # -- commit log -------------------------------------------------------
    def _commit_dir(self) -> str:
        return f"{self.location}/_commits"

    def _record_names(self) -> list[str]:
        return [n for n in workspace.list_names(self.spark, self._commit_dir()) if re.fullmatch(r"\d+\.json", n)]

    def _record(self, name: str) -> dict:
        # Records never change, so each is read once.
        if name not in self._records:
            self._records[name] = json.loads(workspace.read_text(self.spark, f"{self._commit_dir()}/{name}"))
        return self._records[name]

    def commits(self) -> list[dict]:
        """The record of every version, oldest first."""
        return [self._record(n) for n in self._record_names()]

    def current(self) -> dict | None:
        """The record of the current version."""
        names = self._record_names()
        return self._record(names[-1]) if names else None

    def exists(self) -> bool:
        return self.current() is not None

    def log(self) -> DataFrame:
        """One row per version: the runs and stream batches it applied, the rows it kept of the version before and those it has."""
        rows = [(c["version"], c.get("runs", []), c.get("rows_kept"), sum(map(_rows, c["folders"])), c.get("batches", []), c.get("note")) for c in self.commits()]
        return self.spark.createDataFrame(rows, LOG_SCHEMA)

    def applied_runs(self) -> set:
        """Run ids recorded as applied by earlier commits."""
        return {run for c in self.commits() for run in c.get("runs", [])}

    def withdrawn_runs(self) -> set:
        """Applied runs whose rows were taken out again."""
        return {run for c in self.commits() for run in c.get("withdrawn", [])}

    def _base(self) -> dict:
        """The current version, which the next change builds on."""
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"history table at {self.location} does not exist")
        self.read_version = cur["version"]
        return cur

    def _claim(self, folders: list[dict], note: str, **extra) -> None:
        """Publish the next version, on top of the one last read.

        A writer that read version n claims n + 1; if another writer has claimed
        it meanwhile, the change was computed from a stale version and is refused
        rather than silently overwriting the other's work.
        """
        if self.read_version is None and self.exists():
            self._base()
        version = 0 if self.read_version is None else self.read_version + 1
        record = {"version": version, "folders": folders, "note": note, **extra}
        if not workspace.publish_text(self.spark, f"{self._commit_dir()}/{version:09d}.json", json.dumps(record, sort_keys=True)):
            raise ConcurrentCommit(f"version {version} of {self.location} was committed by another writer")
        self.read_version = version
        self.register_name()

    # -- reading ----------------------------------------------------------
    def _paths(self, folder: dict, only: set[str] | None = None) -> list[str]:
        if "parts" not in folder:
            return [folder["path"]]
        return [f"{folder['path']}/{PART}={p}" for p in folder["parts"] if only is None or p in only]

    def _bucketed(self, folder: dict) -> DataFrame:
        table = f"barkeep_{hashlib.sha1(folder['path'].encode()).hexdigest()[:20]}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{table}` ({cols}) USING parquet "
            f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {folder['buckets']} BUCKETS "
            f"LOCATION '{folder['path']}'"
        )
        return self.spark.table(table).select(*self.columns)

    def _scan(self, folders: list[dict], only: set[str] | None = None) -> DataFrame:
        """Rows of some folders; with ``only``, those of the named parts."""
        frames = [self._bucketed(f) for f in folders if "buckets" in f]
        paths = [p for f in folders if "buckets" not in f for p in self._paths(f, only)]
        if paths:
            frames.append(self.spark.read.schema(self.schema).parquet(*paths).select(*self.columns))
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of the current version, or of an earlier one."""
        if version is not None:
            return self._scan(self._record(f"{version:09d}.json")["folders"])
        return self._scan(self._base()["folders"])

    def read_parts_of(self, rows: DataFrame) -> DataFrame:
        """The parts of the current version that can hold keys of ``rows``; all of it if it is not split into parts."""
        folders = self._base()["folders"]
        if not all("parts" in f for f in folders):
            return self._scan(folders)
        # One value for each part.
        return self._scan(folders, {r[PART] for r in rows.select(self.part(F.col(self.key)).alias(PART)).distinct().collect()})

    def register_name(self) -> None:
        """Point the table's name in the catalog at the current version."""
        cur = self.current()
        if cur is None or self.name is None:
            return
        columns = ", ".join(f"`{c}`" for c in self.columns)
        selects = []
        split = [p.removeprefix(f"{self.location}/data/") for f in cur["folders"] if "parts" in f for p in self._paths(f)]
        if split:
            selects.append(f"SELECT {columns} FROM parquet.`{self.location}/data/{{{','.join(split)}}}`")
        for folder in cur["folders"]:
            if "parts" not in folder:
                # A folder from elsewhere may lack a column.
                present = set(self.spark.read.parquet(folder["path"]).columns)
                own = ", ".join(f"`{f.name}`" if f.name in present else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema.fields)
                selects.append(f"SELECT {own} FROM parquet.`{folder['path']}`")
        if not selects:
            empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema.fields)
            selects.append(f"SELECT {empty} WHERE false")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('{LOCATION_PROPERTY}' = '{self.location}') AS {' UNION ALL '.join(selects)}")

    # -- writing ----------------------------------------------------------
    def _write(self, df: DataFrame) -> dict:
        """Write rows to a new folder and describe it."""
        folder = f"{self.location}/data/{uuid.uuid4().hex}"
        self._made_here.add(folder)
        if self.buckets:
            # Hash-partition on the key into exactly the bucket count first, so
            # each task writes one bucket file instead of one file per bucket.
            laid_out = df.select(*self.columns).repartition(self.buckets, self.key).sortWithinPartitions(self.key)
            table = f"barkeep_{hashlib.sha1(folder.encode()).hexdigest()[:20]}"
            laid_out.write.format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key).option("path", folder).saveAsTable(table)
            return {"path": folder, "buckets": self.buckets, "rows": self.spark.table(table).count()}
        rows = df.select(*self.columns, self.part(F.col(self.key)).alias(PART))
        # Adaptive execution splits a large part across tasks and merges small ones.
        rows.hint("rebalance", PART).sortWithinPartitions(PART, self.key).write.partitionBy(PART).parquet(folder)
        counts = self.spark.read.schema(f"{PART} string").parquet(folder).groupBy(PART).count()
        return {"path": folder, "parts": {r[PART]: r["count"] for r in counts.orderBy(PART).collect()}}

    def create_if_absent(self, note: str = "create") -> bool:
        """Create an empty table if there is none; never replace one."""
        if self.exists():
            self.register_name()
            return False
        self._claim([], note, rows_kept=0)
        return True

    def adopt(self, folder: str, note: str = "adopt") -> bool:
        """Use an existing Parquet folder as the first version, without copying."""
        if self.exists():
            self.register_name()
            return False
        self._claim([{"path": folder, "adopted": True, "rows": self.spark.read.parquet(folder).count()}], note, rows_kept=0)
        return True

    def commit(self, df: DataFrame, note: str = "", **extra) -> DataFrame:
        """Write ``df`` as the complete next version, then switch to it."""
        self._claim([self._write(df)], note, **extra)
        return self.read()

    def append(self, df: DataFrame, note: str = "append", **extra) -> DataFrame:
        """Insert rows without rewriting any."""
        cur = self._base()
        self._claim([*cur["folders"], self._write(df)], note, rows_kept=sum(map(_rows, cur["folders"])), **extra)
        return self.read()

    def upsert(self, df: DataFrame, note: str = "upsert", base: int | None = None, gone: DataFrame | None = None, **extra) -> DataFrame:
        """Replace all rows whose key ``df`` holds by its rows, rewriting only the parts in which that changes a row.

        Rows whose key ``gone`` holds are removed without a replacement. Where ``df``
        was computed from the table itself, ``base`` names the version it was computed
        from; the change is refused if that is no longer current.
        """
        folders = self._base()["folders"]
        if base is not None and base != self.read_version:
            raise ConcurrentCommit(f"{self.location} has moved on from version {base}")
        rows = df.select(*self.columns, F.lit(False).alias("_gone"))
        if gone is not None:
            rows = rows.unionByName(gone.select(self.key, F.lit(True).alias("_gone")), allowMissingColumns=True)
        # Written once, as the rows are needed several times.
        staged = f"{self.location}/data/{uuid.uuid4().hex}"
        self._made_here.add(staged)
        rows.write.parquet(staged)
        staged_rows = self.spark.read.schema(rows.schema).parquet(staged)
        rest, changed, current = [], None, self._scan(folders)
        if not self.buckets and all("parts" in f for f in folders):
            changed = self._changed_parts(self.read_parts_of(staged_rows), staged_rows)
            rest = [{**f, "parts": {p: n for p, n in f["parts"].items() if p not in changed}} for f in folders]
            rest = [f for f in rest if f["parts"]]
            current = self._scan(folders, changed)
        new = staged_rows.where("not _gone")
        if changed is None or changed:
            added = new if changed is None else new.where(self.part(F.col(self.key)).isin(changed))
            rest.append(self._write(delete_matching(current, staged_rows, self.key).unionByName(added.drop("_gone"))))
        self._claim(rest, note, rows_kept=sum(map(_rows, rest)) - new.count(), **extra)
        workspace.remove_own(self.spark, staged, self._made_here)
        return self.read()

    def _changed_parts(self, current: DataFrame, staged_rows: DataFrame) -> set[str]:
        """Parts in which the staged rows differ from the current ones of the same keys."""
        replaced = current.join(staged_rows.select(self.key).distinct(), self.key, "left_semi").select(*self.columns, F.lit(-1).alias("_copies"))
        both = staged_rows.where("not _gone").drop("_gone").withColumn("_copies", F.lit(1)).unionByName(replaced)
        differing = both.groupBy(*self.columns).agg(F.sum("_copies").alias("_copies")).where("_copies != 0")
        return {r[PART] for r in differing.select(self.part(F.col(self.key)).alias(PART)).distinct().collect()}

    def compact(self, note: str = "compact") -> DataFrame:
        """Rewrite the current version into one folder, in the layout that this object was given."""
        folders = self._base()["folders"]
        return self.commit(self._scan(folders), note=note, rows_kept=sum(map(_rows, folders)))

    def retire_unused(self) -> list[str]:
        """Delete folders this process wrote that the current version no
        longer uses. Adopted folders and other writers' folders stay."""
        live = {f["path"] for f in (self.current() or {"folders": []})["folders"]}
        return [f for f in sorted(self._made_here - live) if workspace.remove_own(self.spark, f, self._made_here)]
