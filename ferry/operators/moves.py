"""Source rows whose key was changed, and source transactions that landed only in part."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators import changes as C
from ferry.session import checkpoint_root

TABLE_KEY = ("schema_name", "table_name", "key")


def _kept(df: DataFrame) -> DataFrame:
    """Written to the shared checkpoint folder, so that repeated passes start from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def keyed_changes(log: DataFrame, table_keys: C.TableKeys) -> DataFrame:
    """One row per position with ``old`` and ``new``, the keys before and after the change, and whether it is ``usable``.

    Changes that cannot be applied, and those of tables without a configured key, have neither key.
    """
    known = F.lit(False)
    for schema, table in table_keys:
        known = known | ((F.col("schema_name") == schema) & (F.col("table_name") == table))
    usable = known & C.quarantine_reason(table_keys).isNull()
    first = C.first_deliveries(log)
    return first.withColumn("usable", usable).withColumns(
        {
            "old": F.when(F.col("usable") & F.col("op").isin("U", "D"), C.rendered_key(F.col("old_key"), table_keys)),
            "new": F.when(F.col("usable") & F.col("op").isin("I", "U"), C.rendered_key(F.col("new_row"), table_keys)),
        }
    )


# ---------------------------------------------------------------- key changes


def key_chains(log: DataFrame, table_keys: C.TableKeys) -> DataFrame:
    """Rows that are alive and have changed their key: ``key`` now, ``first_key``, ``moves`` and ``last_move_lsn``.

    In position order an insert starts a row, an update with another key moves it and a delete ends it; an insert or
    move onto a taken key ends the row that was there.  What comes next at a key after a row has moved there tells
    whether it moved on, ended or still stands.  Moves are then linked to their successors, and each pass doubles the
    number of moves that a row looks back over, so long chains need few passes.
    """
    changes = keyed_changes(log, table_keys).where("usable").select("schema_name", "table_name", "lsn", "op", "old", "new")
    moved = (F.col("op") == "U") & (F.col("old") != F.col("new"))
    changes = _kept(changes.where(moved | F.col("op").isin("I", "D")).withColumn("moved", moved))
    moves = changes.where("moved").select("schema_name", "table_name", "lsn", F.col("old").alias("first_key"), F.col("new").alias("key"))

    table = ("schema_name", "table_name", "lsn")
    arrivals = changes.where(F.col("op").isin("I", "U")).select(*table, F.col("new").alias("key"), F.when(F.col("moved"), "in").otherwise("start").alias("event"))
    departures = changes.where(F.col("op").isin("D", "U")).select(*table, F.col("old").alias("key"), F.when(F.col("moved"), "out").otherwise("end").alias("event"))
    at_targets = arrivals.unionByName(departures).join(moves.select(*TABLE_KEY).distinct(), list(TABLE_KEY), "left_semi")
    place = at_targets.select(
        F.to_json(F.array(*TABLE_KEY)).alias("place"), "lsn", "event", F.struct("event", F.col("lsn").alias("at")).alias("then")
    )
    after = C.with_next_change(place, "place", "then").where(F.col("event") == "in")
    alive = after.where(F.col("next_then").isNull()).select("lsn")
    onward = after.where(F.col("next_then.event") == "out").select(F.col("lsn").alias("before"), F.col("next_then.at").alias("lsn"))

    chains = _kept(moves.join(onward, "lsn", "left").withColumn("moves", F.lit(1).cast("long")))
    while not chains.where(F.col("before").isNotNull()).isEmpty():
        earlier = chains.select(
            F.col("lsn").alias("before"), F.col("before").alias("_before"), F.col("moves").alias("_moves"), F.col("first_key").alias("_first")
        )
        chains = _kept(
            chains.join(earlier, "before", "left").select(
                "schema_name", "table_name", "key", "lsn",
                F.coalesce("_first", "first_key").alias("first_key"),
                F.col("_before").alias("before"),
                (F.col("moves") + F.coalesce("_moves", F.lit(0))).alias("moves"),
            )
        )
    return chains.join(alive, "lsn", "left_semi").select(*TABLE_KEY, "first_key", "moves", F.col("lsn").alias("last_move_lsn"))


# --------------------------------------------------------- whole transactions


def held_transactions(changes: DataFrame, cut: dt.datetime) -> DataFrame:
    """``(xid, last_lsn, reason)`` of the transactions that must not show in a snapshot as landed by ``cut``.

    ``changes`` is the result of :func:`keyed_changes`.  ``incomplete``: some of its changes had not landed.
    ``waiting``: it comes after a held transaction and shares a row with it, so it would show on top of a gap.  Each
    pass finds for every row the first held transaction and holds all later ones on it.
    """
    ends = changes.groupBy("xid").agg(F.max("lsn").alias("last_lsn"), F.max(F.col("landed_at") > F.lit(cut)).alias("incomplete"))
    rows = changes.where("usable").select("xid", "schema_name", "table_name", F.explode(F.array_distinct(F.array("old", "new"))).alias("key"))
    touched = _kept(rows.where(F.col("key").isNotNull()).distinct().join(ends, "xid"))
    held = _kept(ends.where("incomplete").select("xid", "last_lsn", F.lit("incomplete").alias("reason")))
    news = held
    firsts = None
    while not news.isEmpty():
        # Only rows of transactions held in the last pass can have got an earlier first one.
        found = touched.join(news.select("xid"), "xid", "left_semi").groupBy(*TABLE_KEY).agg(F.min("last_lsn").alias("first"))
        firsts = found if firsts is None else firsts.unionByName(found).groupBy(*TABLE_KEY).agg(F.min("first").alias("first"))
        firsts = _kept(firsts)
        later = touched.join(firsts, list(TABLE_KEY)).where(F.col("last_lsn") > F.col("first")).select("xid", "last_lsn").distinct()
        news = _kept(later.join(held.select("xid"), "xid", "left_anti").withColumn("reason", F.lit("waiting")))
        held = held.unionByName(news)
    return held


def whole_transactions(log: DataFrame, table_keys: C.TableKeys, cut: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The live rows of all tables as landed by ``cut`` without any part of a held transaction, and the held ones.

    Inserts and updates put a row under its key; deletes, and updates that change the key, remove the old key's row.
    """
    changes = _kept(keyed_changes(log, table_keys).select("xid", "lsn", "schema_name", "table_name", "usable", "old", "new", "new_row", "landed_at"))
    held = held_transactions(changes, cut)
    shown = changes.where("usable").join(held.select("xid"), "xid", "left_anti")
    gone = (F.col("old").isNotNull()) & (F.col("new").isNull() | (F.col("old") != F.col("new")))
    effects = F.array_compact(
        F.array(
            F.when(F.col("new").isNotNull(), F.struct(F.col("new").alias("key"), F.lit(True).alias("put"))),
            F.when(gone, F.struct(F.col("old").alias("key"), F.lit(False).alias("put"))),
        )
    )
    each = shown.select("schema_name", "table_name", "lsn", "new_row", F.inline(effects))
    last = C.latest_per_key(each.withColumn("row", F.when(F.col("put"), F.col("new_row"))), TABLE_KEY, ["row"])
    return last.where(F.col("row").isNotNull()).select(*TABLE_KEY, "lsn", "row"), held
