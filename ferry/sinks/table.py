"""A destination table stored as parquet folders plus a log of commit files.

Each write puts its rows into a new data folder, then publishes a commit file
``_commits/<version>.json`` naming the folders that make up the table, the
saved bookmark and the ids of applied streaming batches.  A commit file is
created under a temporary name and renamed into place; the rename fails if
that version already exists, so of two concurrent writers only one wins and
a failed or interrupted write leaves the previous version readable.  Data,
bookmark and batch ids therefore change together or not at all.

Appends add a folder without rewriting old ones; overwrites publish a single
new folder.  Keyed writes (upserts and change merges) add a delta folder with
the batch's rows only, and reads let the newest delta row of a key replace all
older rows of that key.  Once the deltas are many, or large against the table,
the next keyed write folds them into the table's hash buckets, so that over
time a run writes in proportion to its batch.  Tables fed by change logs keep
two hidden columns, the applied log position per key and a delete marker, so a
late or repeated change never overrides a newer one.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPLIED_LSN = "_ferry_lsn"
BUCKET = "_ferry_bucket"
DELETED = "_ferry_deleted"
HIDDEN = (APPLIED_LSN, DELETED)
DELTA = "_ferry_delta"  # the version that wrote a delta row

#: Deltas are folded in when there are so many, or when they hold this share of the table's bytes.
MOST_DELTAS = 16
DELTA_SHARE = 0.25
BUCKET_BYTES = 256 << 20


class CommitConflict(RuntimeError):
    pass


@dataclass
class Commit:
    version: int
    data: list[str]
    schema: T.StructType
    bookmark: dict = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    info: dict = field(default_factory=dict)
    set_aside: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------- commits
    def _commit_dir(self):
        return self._Path(self.path + "/_commits")

    def versions(self) -> list[int]:
        d = self._commit_dir()
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def current(self) -> Commit | None:
        vs = self.versions()
        if not vs:
            return None
        return self._load(vs[-1])

    def _load(self, version: int) -> Commit:
        stream = self._fs.open(self._Path(f"{self.path}/_commits/{version:020d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        doc = json.loads("\n".join(lines))
        return Commit(
            version=doc["version"],
            data=doc["data"],
            schema=T.StructType.fromJson(doc["schema"]),
            bookmark=doc.get("bookmark", {}),
            batches=doc.get("batches", {}),
            info=doc.get("info", {}),
            set_aside=doc.get("set_aside", {}),
        )

    def _publish(self, commit: Commit) -> Commit:
        doc = {
            "version": commit.version,
            "data": commit.data,
            "schema": commit.schema.jsonValue(),
            "bookmark": commit.bookmark,
            "batches": commit.batches,
            "info": commit.info,
            "set_aside": commit.set_aside,
        }
        self._fs.mkdirs(self._commit_dir())
        tmp = self._Path(f"{self.path}/_commits/.{commit.version:020d}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(doc).encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{self.path}/_commits/{commit.version:020d}.json")
        if not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise CommitConflict(f"version {commit.version} of {self.path} was committed by another writer")
        return commit

    def _next(self) -> int:
        cur = self.current()
        return 1 if cur is None else cur.version + 1

    # -------------------------------------------------------------- buckets
    def default_buckets(self) -> int:
        return int(self.spark.conf.get("spark.ferry.table.buckets", "64"))

    @staticmethod
    def _bucketing(commit: Commit | None) -> dict | None:
        return commit.info.get("bucketed") if commit else None

    def _paths(self, commit: Commit, buckets: Sequence[int] | None = None) -> list[str]:
        paths = list(commit.data) if buckets is None else []
        b = self._bucketing(commit)
        if b:
            for k, ps in b["paths"].items():
                if buckets is None or int(k) in buckets:
                    paths += ps
        return paths

    def _bytes(self, paths: Sequence[str]) -> int:
        return sum(self._fs.getContentSummary(self._Path(p)).getLength() for p in paths if self._fs.exists(self._Path(p)))

    def _rows(self, commit: Commit, buckets: Sequence[int] | None = None) -> DataFrame:
        """Stored rows, hidden columns included, with deltas merged in; of the given buckets, where a table has them."""
        paths = self._paths(commit, buckets)
        reader = self.spark.read.schema(commit.schema)
        if commit.info.get("partition_by"):
            reader = reader.option("basePath", commit.data[0])
        rows = reader.parquet(*paths) if paths else self.spark.createDataFrame([], commit.schema)
        b = self._bucketing(commit)
        if not b or not b.get("deltas"):
            return rows
        written = self.spark.read.schema(T.StructType([*commit.schema.fields, T.StructField(DELTA, T.LongType())])).parquet(*b["deltas"])
        if len(b["deltas"]) > 1:
            rest = [c for c in commit.schema.names if c not in b["key"]]
            newest = written.groupBy(*[F.col(f"`{k}`") for k in b["key"]]).agg(
                F.max_by(F.struct(*[F.col(f"`{c}`") for c in rest]), DELTA).alias("_newest")
            )
            written = newest.select(*[F.col(f"`{c}`") if c in b["key"] else F.col("_newest")[c].alias(c) for c in commit.schema.names])
        return upsert_contents(rows, written.select(*[F.col(f"`{c}`") for c in commit.schema.names]), b["key"])

    def _bucketed(self, rows: DataFrame, key: Sequence[str], size: int) -> dict:
        """Write a whole table in buckets; ``size``, in bytes, tells how many it needs."""
        n = max(self.default_buckets(), math.ceil(size / BUCKET_BYTES))
        written = self._write_bucketed(rows, key, n)
        return {"bucketed": {"n": n, "key": list(key), "paths": {str(k): [v] for k, v in written.items()},
                             "bytes": self._bytes(list(written.values()))}}

    def _written_buckets(self, folder: str) -> dict[int, str]:
        out = {}
        p = self._Path(folder)
        if not self._fs.exists(p):
            return out
        for st in self._fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith(BUCKET + "="):
                out[int(name.split("=", 1)[1])] = f"{folder}/{name}"
        return out

    def _write_bucketed(self, df: DataFrame, key: Sequence[str], n: int) -> dict[int, str]:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        # Rebalancing puts a bucket's rows together, few files each, and splits buckets that are too large for a task.
        df.withColumn(BUCKET, bucket_of(key, n)).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
        return self._written_buckets(folder)

    def keyed_rewrite(self, batch_keys: DataFrame, key: Sequence[str], build, bookmark=None, batch=None,
                      bucket_by: Sequence[str] | None = None, set_aside: dict[str, str] | None = None):
        """Rewrite only the key buckets that ``batch_keys`` touches.

        ``build(current)`` receives the current rows of those buckets (hidden
        columns included) and returns ``(new_rows, extra)``; the new rows
        replace the touched buckets in one commit and ``extra`` is returned.
        A table not yet bucketed by ``key`` is converted on its first keyed write.
        ``bucket_by`` (default ``key``) names the columns that choose the bucket.
        """
        key = list(bucket_by or key)
        self.fold()
        base = self.current()
        b = self._bucketing(base)
        convert = base is None or bool(base.data) or not b or list(b["key"]) != list(key)
        n = b["n"] if b and not convert else self.default_buckets()
        if convert:
            current = self.read(with_hidden=True) if base is not None else None
            touched = None
        else:
            touched = sorted(r[0] for r in batch_keys.select(bucket_of(key, n)).distinct().collect())
            paths = self._paths(base, touched)
            current = (self.spark.read.schema(base.schema).parquet(*paths) if paths
                       else self.spark.createDataFrame([], base.schema))
        new_rows, extra = build(current)
        written = self._write_bucketed(new_rows, key, n)
        if convert:
            layout = {str(k): [v] for k, v in written.items()}
        else:
            layout = {k: list(v) for k, v in b["paths"].items() if int(k) not in touched}
            layout.update({str(k): [v] for k, v in written.items() if k in touched})
        info = {"bucketed": {"n": n, "key": list(key), "paths": layout}}
        commit = self._derive(base, [], new_rows.schema, bookmark, batch, info, set_aside)
        self._publish(commit)
        return extra

    def put_rows(self, batch_keys: DataFrame, key: Sequence[str], choose, bookmark=None, batch=None,
                 set_aside: dict[str, str] | None = None):
        """Add rows or replace the stored ones of their key, in one commit that writes little more than these rows.

        ``choose(current)`` receives all stored rows that may share a key with ``batch_keys``, hidden columns included,
        or None if there is no table.  It returns ``(rows, extra)``: at most one row a key, and a value to hand back.
        """
        base = self.current()
        b = self._bucketing(base)
        ready = b is not None and not base.data and list(b["key"]) == list(key)
        deltas = list(b.get("deltas", [])) if ready else []
        if not ready or len(deltas) >= MOST_DELTAS or b.get("delta_bytes", 0) > DELTA_SHARE * b.get("bytes", 0):
            current = None if base is None else self._rows(base)
            rows, extra = choose(current)
            contents = rows if current is None else upsert_contents(current, rows, key)
            size = self._bytes([*self._paths(base), *deltas]) if base is not None else 0
            self._publish(self._derive(base, [], contents.schema, bookmark, batch, self._bucketed(contents, key, size), set_aside))
            return extra
        touched = sorted(r[0] for r in batch_keys.select(bucket_of(key, b["n"])).distinct().collect())
        rows, extra = choose(self._rows(base, touched))
        schema = merged_schema(base.schema, rows.schema)
        folder = self._write_data(conform_to(rows, schema).withColumn(DELTA, F.lit(base.version + 1).cast("long")))
        b = dict(b, deltas=[*deltas, folder], delta_bytes=b.get("delta_bytes", 0) + self._bytes([folder]))
        self._publish(self._derive(base, [], schema, bookmark, batch, {"bucketed": b}, set_aside))
        return extra

    def fold(self) -> None:
        """Write the rows of all deltas into the table's buckets; no row changes."""
        base = self.current()
        b = self._bucketing(base)
        if b and b.get("deltas"):
            size = self._bytes([*self._paths(base), *b["deltas"]])
            self._publish(self._derive(base, [], base.schema, None, None, self._bucketed(self._rows(base), b["key"], size)))

    def _write_data(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(folder)
        return folder

    # ---------------------------------------------------------------- reads
    def read(self, with_hidden: bool = False) -> DataFrame:
        """The table's current rows (live rows only, hidden columns removed, unless ``with_hidden``)."""
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no table at {self.path}")
        df = self._rows(cur)
        if with_hidden:
            return df
        if DELETED in df.columns:
            df = df.where(~F.coalesce(F.col(DELETED), F.lit(False)))
        return df.select(*[c for c in df.columns if c not in HIDDEN])

    def bookmark(self) -> dict:
        cur = self.current()
        return dict(cur.bookmark) if cur else {}

    def write_aside(self, rows: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write rows that a run cannot load, one folder a kind; the run's commit then names the folders.

        Folders that no commit names belong to failed runs, so a repeated run adds no row twice.
        """
        folder = f"{self.path}/_set_aside/{uuid.uuid4().hex}"
        for kind, found in rows.items():
            found.write.parquet(f"{folder}/{kind}")
        return {kind: f"{folder}/{kind}" for kind in rows}

    def set_aside(self, kind: str) -> list[str]:
        """Folders with the rows of one kind that committed runs could not load, oldest first."""
        commits = [self._load(v) for v in self.versions()]
        return [c.set_aside[kind] for c in commits if kind in c.set_aside]

    def has_applied(self, batch: tuple[str, int] | None) -> bool:
        """Whether a micro-batch, given as streaming query and batch number, is already in the table."""
        cur = self.current()
        return batch is not None and cur is not None and cur.batches.get(batch[0], -1) >= batch[1]

    # --------------------------------------------------------------- writes
    def adopt(self, source_path: str, schema: T.StructType) -> Commit:
        """Start the table from existing parquet files (no copy)."""
        return self._publish(Commit(self._next(), [source_path], schema))

    def overwrite(self, df: DataFrame, bookmark: dict | None = None, batch: tuple[str, int] | None = None, info=None,
                  partition_by: Sequence[str] = (), set_aside: dict[str, str] | None = None) -> Commit:
        """Replace the contents; ``partition_by`` writes one folder per value (e.g. per source table)."""
        base = self.current()
        folder = self._write_data(df, partition_by)
        info = dict(info or {}, **({"partition_by": list(partition_by)} if partition_by else {}))
        return self._publish(self._derive(base, [folder], df.schema, bookmark, batch, info, set_aside))

    def append(self, df: DataFrame, bookmark: dict | None = None, batch: tuple[str, int] | None = None, info=None,
               set_aside: dict[str, str] | None = None) -> Commit:
        """Add rows, matching columns by name; new columns become nullable, missing ones null."""
        self.fold()  # rows that are added now must not give way to older deltas
        base = self.current()
        if base is None:
            return self.overwrite(df, bookmark, batch, info, set_aside=set_aside)
        schema = merged_schema(base.schema, df.schema)
        b = self._bucketing(base)
        if b:
            written = self._write_bucketed(conform_to(df, schema), b["key"], b["n"])
            layout = {k: list(v) for k, v in b["paths"].items()}
            for k, v in written.items():
                layout.setdefault(str(k), []).append(v)
            info = dict(info or {}, bucketed=dict(b, paths=layout))
            return self._publish(self._derive(base, list(base.data), schema, bookmark, batch, info, set_aside))
        folder = self._write_data(conform_to(df, schema))
        return self._publish(self._derive(base, base.data + [folder], schema, bookmark, batch, info, set_aside))

    def replace_rows(self, new_contents: DataFrame, bookmark=None, batch=None, info=None) -> Commit:
        """Publish a full new version computed from the current one (used by upserts and merges)."""
        base = self.current()
        folder = self._write_data(new_contents)
        return self._publish(self._derive(base, [folder], new_contents.schema, bookmark, batch, info))

    def _derive(self, base, data, schema, bookmark, batch, info, set_aside=None) -> Commit:
        bm = dict(base.bookmark) if base else {}
        if bookmark:
            bm.update(bookmark)
        batches = dict(base.batches) if base else {}
        if batch is not None:
            batches[batch[0]] = batch[1]
        return Commit((base.version + 1) if base else 1, data, schema, bm, batches, info or {}, set_aside or {})


def bucket_of(key: Sequence[str], n: int) -> Column:
    """Hash bucket of a key, ``0 .. n-1``."""
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in key]), F.lit(n)).cast("int")


def merged_schema(target: T.StructType, batch: T.StructType) -> T.StructType:
    fields = list(target.fields)
    names = set(target.fieldNames())
    for f in batch.fields:
        if f.name not in names:
            fields.append(T.StructField(f.name, f.dataType, True, f.metadata))
    return T.StructType(fields)


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in order, by name; absent ones null, types cast."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f"`{f.name}`")
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def winners_by_key(batch: DataFrame, key: Sequence[str], order_by: str | None) -> DataFrame:
    """One batch row per key: the highest ``order_by`` value wins; ``order_by`` is dropped.

    Two rows of a key tying on the winning value fail the job (JVM-side, in
    the same pass that writes); with no ``order_by`` any repeated key fails.
    Counting per (key, order) first and then taking the max per key keeps the
    work map-side combinable when one key holds many rows.
    """
    rest = [c for c in batch.columns if c not in key and c != order_by]
    order_col = F.col(f"`{order_by}`") if order_by else F.lit(0)
    lvl1 = batch.groupBy(*key, order_col.alias("_o")).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*rest)).alias("_r")
    )
    lvl2 = lvl1.groupBy(*key).agg(F.max(F.struct("_o", "_n", "_r")).alias("_w"))
    tie_ok = F.when(
        F.col("_w._n") > 1,
        F.raise_error(F.lit(f"two batch rows of one key tie on {order_by or 'the key'}")),
    ).isNull()
    return lvl2.where(tie_ok).select(*key, *[F.col("_w._r")[c].alias(c) for c in rest])


def upsert_contents(target: DataFrame, winners: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus the batch's winning rows as whole rows."""
    schema = merged_schema(target.schema, winners.schema)
    kept = target.join(winners.select(*key), list(key), "left_anti")
    return conform_to(kept, schema).unionByName(conform_to(winners, schema))


def null_key(key: Sequence[str]) -> Column:
    c = F.lit(False)
    for k in key:
        c = c | F.col(f"`{k}`").isNull()
    return c
