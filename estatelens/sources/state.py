"""Versioned state tables for incremental and streaming maintenance.

A state folder holds numbered versions ``v=<n>``. A version is a set of
Parquet tables plus a small metadata record ``_COMMITTED`` written last, which
also says where tables lie that the version left unchanged; a version without it is an interrupted write and is ignored. Readers always take
the newest committed version, so a job that stops at any point leaves the
previous state intact, and rerunning it continues from there. Older versions
are kept (they are the table's history) and can be expired by the operator.

Tables that are merged by key lie in buckets: a row's bucket follows from a hash of
its key, each bucket is a folder, and a version holds only the buckets it rewrote.
The record says in which version each of the others lies.

File-system calls go through Hadoop's ``FileSystem`` so the same code works on
local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER = "_COMMITTED"


class VersionedState:
    """The state in folder ``root``. ``buckets`` counts for a new state only; one that exists keeps its number.

    A merge reads and writes whole buckets, so choose a number that keeps each
    of them at a few gigabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root
        self._buckets = buckets
        self._metas: dict[int, dict] = {}
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(conf)

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def version_dir(self, version: int) -> str:
        return os.path.join(self.root, f"v={version}")

    def versions(self) -> list[int]:
        if not self._exists(self.root):
            return []
        found = []
        for status in self._fs.listStatus(self._path(self.root)):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                v = int(name[2:])
                if self._exists(os.path.join(self.version_dir(v), MARKER, "_SUCCESS")):
                    found.append(v)
        return sorted(found)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def meta(self, version: int | None = None) -> dict:
        version = self.latest() if version is None else version
        if version is None:
            return {}
        if version not in self._metas:  # a committed version never changes
            rows = self.spark.read.text(os.path.join(self.version_dir(version), MARKER)).collect()
            self._metas[version] = json.loads(rows[0][0]) if rows else {}
        return self._metas[version]

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """Table ``name`` of a version, by default the newest; None if it was never written."""
        return self._load(name, self.meta(version).get("tables", {}).get(name))

    def _load(self, name: str, home: int | dict | None, buckets: Iterable[int] | None = None) -> DataFrame | None:
        if home is None:
            return None
        if isinstance(home, int):
            return self.spark.read.parquet(os.path.join(self.version_dir(home), name))
        wanted = home["buckets"] if buckets is None else [str(x) for x in buckets if str(x) in home["buckets"]]
        paths = [os.path.join(self.version_dir(home["buckets"][x]), name, f"bucket={x}") for x in wanted]
        schema = StructType.fromJson(home["schema"])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def begin(self) -> NextVersion:
        return NextVersion(self)

    def commit(self, tables: dict[str, DataFrame], meta: dict) -> int:
        """Write ``tables`` as the next version, then its marker; other tables stay as they were."""
        following = self.begin()
        for name, df in tables.items():
            following.write(name, df)
        return following.commit(meta)

    def replace_rows(self, name: str, fresh: DataFrame, key: str, meta: dict) -> int:
        """Commit a version of table ``name`` in which ``fresh`` replaces all rows that share its keys.

        Null is a key like any other. Buckets without any of these keys keep their files.
        """
        following = self.begin()
        fresh = fresh.persist()
        touched = following.touched(fresh, key)
        stored = following.read(name, touched)
        if stored is None:
            merged = fresh
        else:
            merged = without_keys(stored, fresh, key).unionByName(fresh)
        following.write_buckets(name, merged, key, touched)
        version = following.commit(meta)
        fresh.unpersist()
        return version


class NextVersion:
    """The version being written. Its own tables can be read at once; nobody else sees them before :meth:`commit`."""

    def __init__(self, state: VersionedState):
        self.state = state
        latest = state.latest()
        meta = state.meta(latest)
        self.version = 0 if latest is None else latest + 1
        self.buckets = meta.get("buckets", state._buckets)
        self.homes = dict(meta.get("tables", {}))

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets that the keys of ``rows`` fall into."""
        return sorted(x[0] for x in rows.select(self.bucket(key)).distinct().collect())

    def read(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """Table ``name`` as it stands, all of it or some buckets; None if it was never written."""
        return self.state._load(name, self.homes.get(name), buckets)

    def write(self, name: str, df: DataFrame) -> None:
        """Write a whole table."""
        df.write.mode("overwrite").parquet(os.path.join(self.state.version_dir(self.version), name))
        self.homes[name] = self.version

    def write_buckets(self, name: str, df: DataFrame, key: str, touched: Iterable[int]) -> None:
        """Write the ``touched`` buckets, of which ``df`` holds all rows; the others stay where they are."""
        folder = os.path.join(self.state.version_dir(self.version), name)
        placed = df.withColumn("bucket", self.bucket(key))
        # Adaptive execution splits a bucket that is large and joins small ones.
        placed.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(folder)
        stored = self.homes.get(name, {}).get("buckets", {})
        homes = {x: at for x, at in stored.items() if int(x) not in set(touched)}
        for status in self.state._fs.listStatus(self.state._path(folder)):
            label, _, number = status.getPath().getName().partition("=")
            if label == "bucket":
                homes[number] = self.version
        self.homes[name] = {"schema": df.schema.jsonValue(), "buckets": homes}

    def commit(self, meta: dict) -> int:
        """Write the marker, which makes this version the newest."""
        payload = json.dumps({**meta, "version": self.version, "buckets": self.buckets, "tables": self.homes}, default=str)
        self.state.spark.createDataFrame([(payload,)], "m string").coalesce(1).write.mode("overwrite").text(
            os.path.join(self.state.version_dir(self.version), MARKER)
        )
        return self.version


def without_keys(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows whose key, null included, is none of those in ``others``."""
    keys = others.select(F.col(key).alias("_key")).distinct()
    return rows.join(keys, rows[key].eqNullSafe(F.col("_key")), "left_anti")
