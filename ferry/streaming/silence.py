"""Report rows that stopped changing, from a change log that is read as it lands.

Time is cut into slots as long as the silence to look for.  Two changes of one slot are never a silence apart, so only
the last change of a slot can begin one, and only the first change of the next slot can end it in time.  Each row thus
needs one small record a slot, which is combined before any shuffle, however often a row changes.  A record is dropped
once its silence is decided, so the memory of a stream that runs for years covers some weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.changes import first_deliveries
from ferry.sinks.table import VersionedTable
from ferry.streaming.jobs import query_of

_MICROSECOND = dt.timedelta(microseconds=1)


def last_changes(changes: DataFrame, key: str, silence: dt.timedelta, lateness: dt.timedelta) -> DataFrame:
    """``(key, slot, first, last)``: the first commit and the last change of every row in every slot of time.

    ``changes`` holds ``key``, ``lsn``, ``commit_ts``, ``op``, ``landed_at``, ``source_file`` and ``usable``.  Copies
    count once, and changes that landed more than ``lateness`` after their commit are left out.
    """
    delay = F.unix_micros("landed_at") - F.unix_micros("commit_ts")
    on_time = first_deliveries(changes).where(F.col("usable") & F.col(key).isNotNull() & (delay <= lateness // _MICROSECOND))
    slot = F.floor(F.unix_micros("commit_ts") / F.lit(silence // _MICROSECOND))
    return on_time.groupBy(key, slot.cast("long").alias("slot")).agg(
        F.min("commit_ts").alias("first"), F.max(F.struct("commit_ts", "lsn", "op")).alias("last")
    )


def silences(slots: DataFrame, key: str, silence: dt.timedelta) -> DataFrame:
    """``(key, silent_since, lsn)``: last changes, other than deletes, that no change follows within ``silence``."""
    following = slots.select(key, (F.col("slot") - 1).alias("slot"), F.unix_micros("first").alias("_next"))
    apart = F.col("_next") - F.unix_micros("last.commit_ts")
    return (
        slots.join(following, [key, "slot"], "left")
        .where((F.col("last.op") != "D") & (F.col("_next").isNull() | (apart > silence // _MICROSECOND)))
        .select(key, F.col("last.commit_ts").alias("silent_since"), F.col("last.lsn").alias("lsn"))
    )


def run_silence_reports(changes: DataFrame, key: str, reports: VersionedTable, memory: VersionedTable, checkpoint: str,
                        silence: dt.timedelta, lateness: dt.timedelta, trigger_once: bool = True):
    """Append every silence to ``reports`` once, as soon as nothing that may still land can end it.

    ``changes`` is a stream in landing order with the columns that :func:`last_changes` reads; rows whose ``usable`` is
    false only show how far the log has landed.  A silence is decided when something has landed more than ``silence``
    and ``lateness`` after its start.  ``memory`` holds the undecided slots.  Both tables name the micro-batches that
    they hold, so a repeated micro-batch reports nothing twice.
    """
    wait = (silence + lateness) // _MICROSECOND

    def apply(batch: DataFrame, batch_id: int) -> None:
        this = (query_of(memory.spark, checkpoint), batch_id)
        if memory.has_applied(this):
            return
        batch = batch.persist()
        before = memory.bookmark().get("landed")
        seen = [x for x in (before, batch.agg(F.max(F.unix_micros("landed_at"))).first()[0]) if x is not None]
        if not seen:
            batch.unpersist()
            return
        landed = max(seen)
        slots = last_changes(batch.where("usable IS NOT NULL"), key, silence, lateness)
        if before is not None:
            slots = slots.unionByName(memory.read()).groupBy(key, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        decided_at = lambda c: F.unix_micros(c) + wait
        if not reports.has_applied(this):
            found = silences(slots, key, silence).where(decided_at("silent_since") < landed)
            reports.append(found if before is None else found.where(decided_at("silent_since") >= before), batch=this)
        memory.overwrite(slots.where(decided_at("last.commit_ts") >= landed), bookmark={"landed": landed}, batch=this)
        batch.unpersist()

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        query.awaitTermination()
    return query
