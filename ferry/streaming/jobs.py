"""Continuous versions of the change-log and message-log jobs.

Each stream reads a landing folder with a declared schema, keeps its
progress in a checkpoint folder, and commits its output so that a restart
from the checkpoint neither loses nor repeats work:

* hourly change counts, two ways: a streaming aggregation keeps the first
  landing of every position and each micro-batch recomputes all hours from
  it (simple, cost grows with history); or a per-position state step emits only
  positions whose first landing changed and each micro-batch rewrites only the
  hours it touches (for long-running streams);
* change apply: each micro-batch is applied with the log-based merge, which
  ignores changes older than the position already applied to a key;
* message transform: a stateless rewrite written by the exactly-once file sink.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.plans.sync import ChangeStream, log_based_sync
from ferry.sinks.table import VersionedTable
from ferry.sources import messages as M
from ferry.sources.tables import SCHEMAS


def read_landing(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over what lands in ``folder`` under names like ``<table>*.parquet``, single files and folders alike."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


def query_of(spark: SparkSession, checkpoint: str) -> str:
    """The lasting id of the streaming query that keeps its progress in ``checkpoint``."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def first_landings(changes: DataFrame) -> DataFrame:
    """Streaming plan: the first landing of every position (earliest landed_at, then smallest source_file).

    Spark keeps the running minimum per lsn in its checkpointed state store, so
    the answer does not depend on arrival order or on copies.
    """
    return changes.groupBy("lsn").agg(
        F.min(F.struct("landed_at", "source_file", "commit_ts", "schema_name", "table_name", "op")).alias("first")
    )


def hourly_counts(firsts: DataFrame) -> DataFrame:
    """Changes per UTC commit hour, table and operation from first landings."""
    f = firsts.select("lsn", "first.*")
    return f.groupBy(
        F.window("commit_ts", "1 hour").start.alias("hour_start"), "schema_name", "table_name", "op"
    ).agg(F.count(F.lit(1)).alias("n_changes"), F.max("landed_at").alias("last_landed_at"))


def run_change_counts(changes: DataFrame, result: VersionedTable, checkpoint: str, trigger_once: bool = True):
    """Maintain hourly change counts in ``result``; returns the started query (finished if ``trigger_once``).

    The per-position aggregation runs in complete mode, so each micro-batch
    sees every first landing and the counts are recomputed and committed with
    the batch id: a replayed batch changes nothing and a late copy or late
    first delivery moves its change to the right hour.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        this = (query_of(result.spark, checkpoint), batch_id)
        if result.has_applied(this):
            return
        result.overwrite(hourly_counts(batch), batch=this)

    writer = (
        first_landings(changes).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


HOUR_GROUP = ["hour_start", "schema_name", "table_name", "op"]

_FIRST_STATE = "landed_at timestamp, source_file string, hour_start timestamp, schema_name string, table_name string, op string"
_MOVES = (
    "lsn long, old_hour timestamp, old_schema string, old_table string, old_op string, "
    "hour_start timestamp, schema_name string, table_name string, op string, landed_at timestamp"
)


def _track_first_landing(key, frames, state):
    """Per position: keep its first landing; emit a move only when the first landing changes."""
    import pandas as pd

    pdf = pd.concat(list(frames), ignore_index=True).sort_values(["landed_at", "source_file"], kind="stable")
    best = pdf.iloc[0]
    cand = (best["landed_at"], best["source_file"])
    old = state.get if state.exists else None
    if old is not None and (old[0], old[1]) <= cand:
        return
    state.update((best["landed_at"], best["source_file"], best["hour_start"], best["schema_name"],
                  best["table_name"], best["op"]))
    yield pd.DataFrame([{
        "lsn": key[0],
        "old_hour": None if old is None else old[2], "old_schema": None if old is None else old[3],
        "old_table": None if old is None else old[4], "old_op": None if old is None else old[5],
        "hour_start": best["hour_start"], "schema_name": best["schema_name"], "table_name": best["table_name"],
        "op": best["op"], "landed_at": best["landed_at"],
    }])


def first_landing_moves(changes: DataFrame) -> DataFrame:
    """Streaming plan: positions whose first landing is new or earlier than before, with old and new hour group."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    from ferry.operators.rows import ship_library

    ship_library()
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("commit_ts") / 3600) * 3600)
    return (
        changes.select("lsn", "landed_at", "source_file", hour.alias("hour_start"), "schema_name", "table_name", "op")
        .groupBy("lsn")
        .applyInPandasWithState(_track_first_landing, _MOVES, _FIRST_STATE, "update", GroupStateTimeout.NoTimeout)
    )


def run_change_counts_incremental(changes: DataFrame, members: VersionedTable, result: VersionedTable,
                                  checkpoint: str, trigger_once: bool = True):
    """Hourly change counts maintained incrementally: each micro-batch touches only the hours it changes.

    ``members`` holds each position's current hour group and first landing,
    bucketed by hour; ``result`` holds the counts, bucketed by hour.  A batch
    rewrites the member buckets of the hours it moves positions out of or into,
    then recomputes only those hours.  Batch ids make replays harmless.
    """

    def apply(moves: DataFrame, batch_id: int) -> None:
        this = (query_of(result.spark, checkpoint), batch_id)
        if result.has_applied(this):
            return
        moves = moves.checkpoint(eager=True)
        hours = moves.select("hour_start").union(
            moves.where(F.col("old_hour").isNotNull()).select(F.col("old_hour").alias("hour_start"))
        ).distinct().checkpoint(eager=True)
        if not members.has_applied(this):
            def rebuild(current):
                new = moves.select("lsn", *HOUR_GROUP, "landed_at")
                if current is None:
                    return new, None
                return current.join(moves.select("lsn"), "lsn", "left_anti").unionByName(new), None

            members.keyed_rewrite(hours, ["lsn"], rebuild, batch=this, bucket_by=["hour_start"])

        def recount(current):
            touched = members.read().join(F.broadcast(hours), "hour_start")
            counts = touched.groupBy(*HOUR_GROUP).agg(
                F.count(F.lit(1)).alias("n_changes"), F.max("landed_at").alias("last_landed_at")
            )
            if current is None:
                return counts, None
            return current.join(hours, "hour_start", "left_anti").unionByName(counts), None

        result.keyed_rewrite(hours, ["hour_start"], recount, batch=this)

    writer = (
        first_landing_moves(changes).writeStream.outputMode("update").foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def run_change_apply(changes: DataFrame, table: VersionedTable, cs: ChangeStream, checkpoint: str,
                     hard_delete: bool = False, trigger_once: bool = True):
    """Apply one source table's changes to ``table`` continuously, a micro-batch at a time."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        this = (query_of(table.spark, checkpoint), batch_id)
        log_based_sync(batch, table, cs, hard_delete=hard_delete, batch=this, resume=False)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def run_message_transform(lines: DataFrame, out_folder: str, checkpoint: str, drop: list[str],
                          renames: dict[str, str], trigger_once: bool = True):
    """Rewrite arriving message lines and append them to ``out_folder`` exactly once."""
    out = M.rewrite(M.decode(lines), drop, renames)
    writer = out.writeStream.format("parquet").option("path", out_folder).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q
