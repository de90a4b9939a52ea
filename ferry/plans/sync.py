"""One stream's sync: scan -> column steps -> row function -> retype -> write -> report.

The column steps always run in the same order: strip ``_sdc_`` metadata, drop
columns (source names), rename (all at once), then the user's row function
(which sees renamed names), then destination type overrides.  Everything but
a Python row function is a projection that Catalyst folds into the scan.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.json import is_json_object
from ferry.functions.names import normalize_mode
from ferry.operators import changes as C
from ferry.operators import columns as K
from ferry.operators import rows as R
from ferry.session import checkpoint_root
from ferry.sinks.table import (
    APPLIED_LSN,
    DELETED,
    VersionedTable,
    conform_to,
    merged_schema,
    null_key,
    winners_by_key,
)

ORDER = "_ferry_order"
HIDDEN_PREFIX = "_ferry_"
#: Folders of read positions are merged when there would be so many.
MOST_POSITION_FOLDERS = 8
REJECTED_LSN = "_sdc_lsn"  # the log position of a rejected change


@dataclass(frozen=True)
class SyncSpec:
    """What one sync run does with its stream.

    ``transform`` is a Python callable, a script text defining
    ``transform(record)``, or ``{name: Column}`` (then ``transform_filter``
    may drop rows); ``output_schema`` declares a Python function's output, else
    it is inferred from lineage, same-name source columns and the output.
    """

    stream: str = ""
    drop_columns: Sequence[str] = ()
    column_map: Sequence[tuple[str, str]] = ()
    transform: Callable | str | Mapping[str, Column] | None = None
    transform_filter: Column | None = None
    output_schema: T.StructType | None = None
    lineage: Mapping[str, str] = field(default_factory=dict)
    sql_types: Sequence[tuple[str, str]] = ()
    emit_method: str | None = "append"
    upsert_key: Sequence[str] = ()
    source_key: Sequence[str] = ("id",)
    order_by: str | None = None
    hard_delete: bool = False

    @property
    def mode(self) -> str:
        return normalize_mode(self.emit_method)

    def renames(self) -> dict[str, str]:
        return K.map_pairs(self.column_map)

    def function(self) -> Callable | None:
        if self.transform is None or isinstance(self.transform, Mapping):
            return None
        if isinstance(self.transform, str):
            return R.load_script(self.transform)
        return self.transform


@dataclass
class Prepared:
    rows: DataFrame
    rejects: DataFrame | None
    type_rejects: DataFrame | None
    key: list[str]
    partial_key: bool

    def reject_tables(self) -> dict[str, DataFrame]:
        """Rows set aside on the way, by kind: failed in the row function, or not fitting a declared type."""
        found = {"script": self.rejects, "type": self.type_rejects}
        position = lambda rows: [F.col(APPLIED_LSN).alias(REJECTED_LSN)] if APPLIED_LSN in rows.columns else []
        return {kind: rows.select(*_visible(rows), *position(rows)) for kind, rows in found.items() if rows is not None}


def _visible(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith(HIDDEN_PREFIX)]


def _hidden(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(HIDDEN_PREFIX)]


def _q(c: str) -> Column:
    return F.col("`" + c + "`")


def prepare(source: DataFrame, spec: SyncSpec, carry: Sequence[str] = (), persist: bool = True) -> Prepared:
    """Apply the column steps and the row function; returns kept rows, rejects and the key.

    ``carry`` source columns travel alongside as ``_ferry_<name>`` (never shown
    to the row function), e.g. ordering columns for upserts and previews.
    """
    fn = spec.function()
    df = source
    for c in carry:
        df = df.withColumn(HIDDEN_PREFIX + c, _q(c))
    if spec.order_by:
        df = df.withColumn(ORDER, _q(spec.order_by))
    hidden = _hidden(df)
    plan = K.rename_plan(K.surviving_columns(_visible(df), spec.drop_columns), spec.renames())
    stepped = df.select(*[_q(old).alias(new) for old, new in plan], *[_q(h) for h in hidden])
    rejects = None
    if isinstance(spec.transform, Mapping):
        if spec.transform_filter is not None:
            stepped = stepped.where(spec.transform_filter)
        stepped = stepped.select(*[c.alias(n) for n, c in spec.transform.items()], *[_q(h) for h in hidden])
    elif fn is not None:
        outcome = R.run_row_function(stepped, fn, carry=hidden)
        if persist:
            outcome = outcome.checkpoint(eager=True)
        schema = spec.output_schema or _conformed_schema(outcome, source, spec)
        stepped = R.typed_output(outcome, schema, carry=hidden)
        rejects = R.rejects(outcome, hidden).unionByName(R.misfits(outcome, schema, hidden)).select(
            *[F.col(HIDDEN_PREFIX + c).alias(c) for c in carry], *[h for h in hidden if h == APPLIED_LSN], "reason", "error"
        )
    type_rejects = None
    if spec.sql_types:
        stepped, type_rejects = K.override_types(stepped, dict(spec.sql_types))
    out_cols = _visible(stepped)
    # Lineage through renames: output name -> source name.
    inverse = {new: old for old, new in plan}
    lineage = dict(spec.lineage) if fn is not None else {o: inverse.get(o, o) for o in out_cols}
    key, partial = K.resolve_key(out_cols, list(spec.upsert_key), list(spec.source_key), lineage)
    return Prepared(stepped, rejects, type_rejects, key, partial)


def _conformed_schema(outcome: DataFrame, source: DataFrame, spec: SyncSpec) -> T.StructType:
    names = R.output_keys(outcome)
    src = K.rename_columns(K.drop_columns(K.strip_metadata(source), spec.drop_columns), spec.renames())
    lineage = {}
    inverse = {new: old for old, new in K.rename_plan(
        K.drop_columns(K.strip_metadata(source), spec.drop_columns).columns, spec.renames())}
    for out, s in spec.lineage.items():
        lineage[out] = s if s in src.columns else inverse.get(s, s)
    new = [n for n in names if n not in lineage and n not in src.columns]
    inferred = R.infer_json_columns(outcome, new)
    position = {c: i for i, c in enumerate(src.columns)}
    names = sorted(names, key=lambda n: (position.get(lineage.get(n, n), len(position)), n))
    cols = R.conform_schema(src.schema, names, inferred, lineage, kinds=R.infer_kinds(outcome))
    return T.StructType([T.StructField(c.column, c.data_type, True) for c in cols])


# ------------------------------------------------------------------ reports

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_upserted", T.LongType()),
        T.StructField("rows_dropped", T.LongType()),
        T.StructField("rows_deleted", T.LongType()),
        T.StructField("lsn_end", T.LongType()),
        T.StructField("replication_method_used", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass
class RunReport:
    status: str
    rows_read: int = 0
    rows_upserted: int = 0
    rows_deleted: int = 0
    lsn_end: int | None = None
    replication_method_used: str = "FULL_TABLE"
    error: str | None = None
    duration_seconds: float = 0.0
    rejects: dict[str, str] = field(default_factory=dict)
    bookmark: dict = field(default_factory=dict)
    keys_deleted: int = 0

    @property
    def rows_dropped(self) -> int:
        return max(self.rows_read - self.rows_upserted, 0)

    def fail(self, e: BaseException) -> None:
        """Describe an unfinished run by its error, and let the error carry the report."""
        cancelled = isinstance(e, KeyboardInterrupt) or "SPARK_JOB_CANCELLED" in str(e)
        self.status = "interrupted" if cancelled else "failed"
        self.error = f"{type(e).__name__}: {e}"
        self.rows_upserted = self.rows_deleted = 0
        e.report = self

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.status, self.rows_read, self.rows_upserted, self.rows_dropped, self.rows_deleted,
              self.lsn_end, self.replication_method_used, self.error)],
            REPORT_SCHEMA,
        )


def run_every(runs: Mapping[str, Callable[[], RunReport]]) -> dict[str, RunReport]:
    """Run named syncs in turn, whatever becomes of the others; every one gets its report."""
    reports = {}
    for name, run in runs.items():
        try:
            reports[name] = run()
        except Exception as e:
            reports[name] = getattr(e, "report", None) or RunReport(status="failed", error=f"{type(e).__name__}: {e}")
    return reports


# --------------------------------------------------------------- full table


def _snapshot_rows(current: DataFrame | None, winners: DataFrame, key: Sequence[str]) -> DataFrame:
    """The snapshot's rows as they are stored.

    Where changes from a log were applied before, rows keep the position that was applied to their key, so that an
    older change arriving later has no effect.
    """
    if current is None or APPLIED_LSN not in current.columns:
        return winners
    stored = current.select(*[_q(k) for k in key], APPLIED_LSN)
    return winners.join(stored, list(key), "left").withColumn(DELETED, F.lit(False))


def full_table_sync(source: DataFrame, table: VersionedTable, spec: SyncSpec) -> RunReport:
    """Snapshot sync of one stream into ``table`` by the spec's write mode.

    ``rows_read`` and ``rows_upserted`` are observed in the passes that read
    and write, never by a second scan.  A failure leaves the table as it was
    and reports status 'failed' with ``rows_upserted`` 0.
    """
    started = time.monotonic()
    checkpoint_root(source.sparkSession)
    mode = spec.mode
    read_obs = Observation("rows_read")
    write_obs = Observation("rows_written")
    report = RunReport(status="failed", replication_method_used="FULL_TABLE")
    try:
        spec.function()  # a script that does not load stops the run before any read
        observed = source.observe(read_obs, F.count(F.lit(1)).alias("n"))
        carry = [k for k in spec.source_key if k in source.columns]
        prep = prepare(observed, spec, carry=carry)
        kept = prep.rows
        rejects = prep.reject_tables()
        if mode == "upsert" and prep.key:
            nameless = kept.where(null_key(prep.key))
            rejects["null_key"] = nameless.select(*_visible(nameless))
            kept = kept.where(~null_key(prep.key))
        batch = kept.drop(*[HIDDEN_PREFIX + c for c in carry]).observe(write_obs, F.count(F.lit(1)).alias("n"))
        report.rejects = table.write_aside(rejects)
        if mode == "append":
            table.append(batch.select(*_visible(batch)), set_aside=report.rejects)
        elif mode == "overwrite":
            table.overwrite(batch.select(*_visible(batch)), set_aside=report.rejects)
        else:
            if not prep.key:
                raise ValueError("upsert needs a key: none of the output columns carry one")
            order = ORDER if ORDER in batch.columns else None
            winners = winners_by_key(batch.select(*_visible(batch), *([ORDER] if order else [])), prep.key, order)
            winners = winners.checkpoint(eager=True)
            table.put_rows(
                winners.select(*prep.key), prep.key,
                lambda current: (_snapshot_rows(current, winners, prep.key), None), set_aside=report.rejects,
            )
        report.rows_read = int(read_obs.get.get("n", 0))
        report.rows_upserted = int(write_obs.get.get("n", 0))
        report.status = "completed"
    except BaseException as e:
        report.fail(e)
        raise
    finally:
        report.duration_seconds = time.monotonic() - started
    return report


@dataclass
class Preview:
    rows: DataFrame
    columns: list[str]

    def count(self) -> int:
        return self.rows.count()


def preview(source: DataFrame, spec: SyncSpec, limit: int = 50, order_by: Sequence[str] = ()) -> Preview:
    """The first ``limit`` rows after the transform, in ``order_by`` source order; nothing is written.

    With an order, Spark keeps a per-task top-``limit`` and merges them
    (``TakeOrderedAndProject``), so no task sorts the whole table.  A row
    function with a declared output first sees only the first source rows, and
    all of them just when too few of those survive.
    """

    def first_rows(part: DataFrame) -> DataFrame:
        rows = prepare(part, spec, carry=order_by, persist=False).rows
        if order_by:
            rows = rows.orderBy(*[_q(HIDDEN_PREFIX + c) for c in order_by])
        rows = rows.limit(limit)
        return rows.select(*_visible(rows))

    if order_by and spec.function() is not None and spec.output_schema is not None:
        checkpoint_root(source.sparkSession)
        rows = first_rows(source.orderBy(*[_q(c) for c in order_by]).limit(20 * limit)).checkpoint(eager=True)
        if rows.count() == limit:
            return Preview(rows, sorted(rows.columns))
    rows = first_rows(source)
    return Preview(rows, sorted(rows.columns))


# ---------------------------------------------------------------- log based


@dataclass(frozen=True)
class ChangeStream:
    """How to read one source table's changes.

    ``key`` maps each key column to its SQL type; ``parse_row`` turns a JSON row into the columns ``row_fields``.
    """

    schema_name: str
    table_name: str
    key: Mapping[str, str]
    parse_row: Callable[[Column], list[Column]]
    row_fields: Sequence[str]

    @property
    def stream(self) -> str:
        return f"{self.schema_name}-{self.table_name}"

    def key_of(self, json_text: str) -> Column:
        """The key held by a JSON text, as a struct; null unless every part is there."""
        parts = [F.get_json_object(json_text, f"$['{name}']").try_cast(kind).alias(name) for name, kind in self.key.items()]
        whole = F.lit(True)
        for part in parts:
            whole = whole & part.isNotNull()
        return F.when(whole, F.struct(*parts))


def classify_changes(first: DataFrame, cs: ChangeStream, hard_delete: bool, keyed: bool = True) -> DataFrame:
    """Add ``_key`` and ``_fate`` (apply / skip / quarantine) to one-per-position changes.

    Changes that are only appended (``keyed`` False) need no key, and their deletes are skipped.
    """
    op = F.col("op")
    key = F.when(op == "D", cs.key_of("old_key")).otherwise(cs.key_of("new_row"))
    has_key = F.col("_key").isNotNull() if keyed else F.lit(True)
    fate = (
        F.when(op.isin("I", "U") & is_json_object("new_row") & has_key, F.lit("apply"))
        .when((op == "D") & F.lit(not (hard_delete and keyed)), F.lit("skip"))
        .when((op == "D") & has_key, F.lit("apply"))
        .otherwise(F.lit("quarantine"))
    )
    return first.withColumn("_key", key).withColumn("_fate", fate)


def parse_changes(changes: DataFrame, cs: ChangeStream, drop: Sequence[str] = (), keyed: bool = True) -> DataFrame:
    """Changes as source columns plus the hidden position and delete marker; dropped columns are never parsed."""
    wanted = K.surviving_columns(cs.row_fields, [c for c in drop if c not in cs.key])
    parsed = dict(zip(cs.row_fields, cs.parse_row(F.col("new_row"))))
    if keyed:
        parsed.update({k: F.col("_key")[k] for k in cs.key})
    return changes.select(
        *[parsed[c].alias(c) for c in wanted],
        F.col("lsn").alias(APPLIED_LSN),
        (F.col("op") == "D").alias(DELETED),
    )


def changes_since_read(changes: DataFrame, cs: ChangeStream, read_at: DataFrame) -> DataFrame:
    """Changes committed at or after their key was read; keys that were not read count from the earliest read on.

    ``read_at`` holds the key columns and the time ``read_at`` of each row's read.
    """
    earliest = read_at.agg(F.min(F.unix_micros("read_at"))).first()[0]
    known = read_at.select(
        F.struct(*[_q(k).cast(kind).alias(k) for k, kind in cs.key.items()]).alias("_key"), F.unix_micros("read_at").alias("_from")
    )
    start = F.coalesce(F.col("_from"), F.lit(earliest), F.unix_micros("commit_ts"))
    return changes.join(known, "_key", "left").where(F.unix_micros("commit_ts") >= start).drop("_from")


def newest_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row with the highest applied position per key."""
    rest = [c for c in rows.columns if c not in key]
    newest = rows.groupBy(*[_q(k) for k in key]).agg(F.max_by(F.struct(*[_q(c) for c in rest]), APPLIED_LSN).alias("_w"))
    return newest.select(*[_q(k) for k in key], *[F.col("_w")[c].alias(c) for c in rest]).select(*[_q(c) for c in rows.columns])


def shape_changes(parsed: DataFrame, cs: ChangeStream, spec: SyncSpec) -> tuple[DataFrame, list[str], dict[str, DataFrame]]:
    """Apply a spec's column steps and row function to changed rows; deletes bypass the function.

    Returns the shaped rows, the output key and the rejects by kind, each with
    the position of its change as ``_sdc_lsn``.  Deletes carry only their key,
    under its output names.
    """
    upserts = parsed.where(~F.col(DELETED))
    prep = prepare(upserts, replace(spec, source_key=tuple(cs.key)), carry=tuple(cs.key))
    kept = prep.rows.drop(*[HIDDEN_PREFIX + k for k in cs.key])
    rejects = prep.reject_tables()
    if spec.mode == "append":
        return kept, prep.key, rejects
    source_of = {new: old for old, new in spec.renames().items()}
    sources = [spec.lineage.get(k, k) for k in prep.key]
    sources = [k if k in cs.key and k not in source_of else source_of.get(k, k) for k in sources]
    if sorted(sources) != sorted(cs.key):
        raise ValueError(f"changes are applied by {list(cs.key)}, but the output's key is {prep.key or 'missing'}")
    keyless = kept.where(null_key(prep.key))
    rejects["null_key"] = keyless.select(*_visible(keyless), F.col(APPLIED_LSN).alias(REJECTED_LSN))
    deletes = parsed.where(F.col(DELETED)).select(
        *[_q(source).alias(k) for source, k in zip(sources, prep.key)], APPLIED_LSN, DELETED
    )
    return kept.where(~null_key(prep.key)).unionByName(deletes, allowMissingColumns=True), prep.key, rejects


def merge_rows(current: DataFrame, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The shaped change rows that take effect, and the deletes among them that remove a live row.

    A row replaces the stored one only if its position is newer than the one
    already applied to that key, so late and repeated changes have no effect.
    Deletes become markers, so an older change arriving later cannot revive a row.
    """
    full = merged_schema(current.schema, rows.schema)
    cur = conform_to(current, full)
    stored = cur.select(
        *[_q(k) for k in key], F.lit(True).alias("_there"), F.col(APPLIED_LSN).alias("_stored"),
        F.coalesce(F.col(DELETED), F.lit(False)).alias("_gone"),
    )
    winners = conform_to(rows, full).join(stored, list(key), "left").where(
        F.col("_stored").isNull() | (F.col(APPLIED_LSN) > F.col("_stored"))
    )
    removed_live = winners.where(F.col(DELETED) & F.col("_there") & ~F.col("_gone"))
    return winners.drop("_there", "_stored", "_gone"), removed_live


_LANDINGS = "landed_at timestamp, n long, mark long"


def landing_counts(rows: DataFrame) -> DataFrame:
    """How many rows landed at which time, with a check sum of their positions."""
    return rows.groupBy("landed_at").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("lsn").alias("mark"))


def unread_changes(rows: DataFrame, saved: Mapping, landings: DataFrame) -> DataFrame:
    """Changes at positions that no earlier run has read, without reading the log's past.

    ``landings`` are the log's :func:`landing_counts`, and ``saved`` names those of the run before.  New rows are where
    these differ, so the log is read from the earliest such time on, and what else landed since is told apart by its
    position.
    """
    spark = rows.sparkSession
    if saved.get("landings"):
        known = spark.read.schema(_LANDINGS).parquet(saved["landings"])
        same = [landings[c].eqNullSafe(known[c]) for c in known.columns]
        differs = landings.join(known, same, "left_anti")
        since = differs.agg(F.min(F.unix_micros("landed_at")).alias("at"), F.count_if(F.col("landed_at").isNull()).alias("nulls")).first()
        undated = F.col("landed_at").isNull() if since.nulls else F.lit(False)
        dated = F.lit(False) if since.at is None else F.col("landed_at") >= F.timestamp_micros(F.lit(since.at))
        rows = rows.where(dated | undated)
    lowest = rows.agg(F.min("lsn")).first()[0]
    if lowest is None or lowest > saved["lsn"]:
        return rows
    seen = spark.read.schema("lsn long").parquet(*saved["positions"]).where(F.col("lsn") >= lowest)
    return rows.join(seen, "lsn", "left_anti")


def remember_positions(positions: DataFrame, saved: Sequence[str], root: str) -> list[str]:
    """Write the positions that a run has read; returns the folders that hold all of them, of which there are few."""
    folder = f"{root}/{uuid.uuid4().hex}"
    if len(saved) + 1 < MOST_POSITION_FOLDERS:
        positions.write.parquet(folder)
        return [*saved, folder]
    earlier = positions.sparkSession.read.schema("lsn long").parquet(*saved)
    earlier.unionByName(positions).repartitionByRange("lsn").sortWithinPartitions("lsn").write.parquet(folder)
    return [folder]


def adds_no_column(rows: DataFrame, stored: T.StructType) -> bool:
    """Whether a table has all columns of ``rows``; fails if one of them cannot take the table's type."""
    full = merged_schema(stored, rows.schema)
    conform_to(rows, full)
    return full == stored


def log_based_sync(
    log: DataFrame,
    table: VersionedTable,
    cs: ChangeStream,
    hard_delete: bool = False,
    batch: tuple[str, int] | None = None,
    resume: bool = True,
    spec: SyncSpec | None = None,
    bookmark_key: str | None = None,
    read_at: DataFrame | None = None,
    landings: str | None = None,
) -> RunReport:
    """Load one stream's newly landed changes into ``table`` and save the bookmark with the data.

    By default, or with a spec in upsert mode, the latest change per key
    decides.  Append mode adds a row for every inserted or updated version.
    Overwrite mode reads the whole log again and replaces the table with the
    outcome, so that a run without new changes does not empty it.

    The bookmark records the highest position read (``lsn``), the folders that
    hold all positions read so far, and how many rows had landed at which time.
    The next run reads only from the earliest time on at which more have landed,
    and there only positions not read before, so changes that land late are
    still applied and redeliveries are not read again.  Truncates, bad
    payloads and keyless changes are set aside as ``quarantine``, rows that
    fail on the way under the kind of their failure.

    After a snapshot load, ``read_at`` tells when each of its rows was read;
    changes committed before are part of the snapshot and have no effect.

    ``landings`` is the folder of the stream's :func:`landing_counts` if these
    were written before, for several runs over one state of the log.  A run
    whose bookmark names the same folder has nothing to read.
    """
    started = time.monotonic()
    spark = log.sparkSession
    checkpoint_root(spark)
    bookmark_key = bookmark_key or cs.stream
    mode = spec.mode if spec is not None else "upsert"
    keyed = mode != "append"
    resume = mode == "append" or (resume and mode != "overwrite")
    saved = table.bookmark().get(bookmark_key, {})
    rows = C.of_table(log, cs.schema_name, cs.table_name)
    if table.has_applied(batch):
        return RunReport(status="completed", replication_method_used="LOG_BASED", lsn_end=saved.get("lsn"))
    report = RunReport(status="failed", replication_method_used="LOG_BASED")
    up_to_date = resume and landings is not None and bool(saved.get("positions")) and saved.get("landings") == landings
    try:
        if resume and not up_to_date:
            if landings is None:
                landings = f"{table.path}/_landings/{uuid.uuid4().hex}"
                landing_counts(rows).write.parquet(landings)
            if saved.get("positions"):
                rows = unread_changes(rows, saved, spark.read.schema(_LANDINGS).parquet(landings))
        if spec is not None:
            spec.function()
        first = C.first_deliveries(rows, with_count=True)
        classified = classify_changes(first, cs, hard_delete, keyed)
        classified = spark.createDataFrame([], classified.schema) if up_to_date else classified.checkpoint(eager=True)
        applied = F.col("_fate") == "apply"
        stats = classified.agg(
            F.sum("deliveries").alias("n"), F.max("lsn").alias("lsn"), F.count_if(applied & (F.col("op") != "D")).alias("upserts")
        ).collect()[0]
        aside = {"quarantine": classified.where(F.col("_fate") == "quarantine").drop("_key", "_fate", "deliveries")}
        changes = classified.where(applied)
        if read_at is not None:
            changes = changes_since_read(changes, cs, read_at)
        # A row that the function or a type check refuses leaves the key's earlier row in place.
        selective = spec is not None and (spec.transform is not None or bool(spec.sql_types))
        if keyed and not selective:
            changes = C.latest_per_key(changes, ["_key"], ["op", "new_row"])
        shaped, key = parse_changes(changes, cs, spec.drop_columns if spec else (), keyed), list(cs.key)
        upserted = Observation("rows_upserted")
        if spec is not None:
            shaped, key, rejects = shape_changes(shaped, cs, spec)
            aside.update(rejects)
        shaped = shaped.observe(upserted, F.count_if(~F.col(DELETED)).alias("n"))
        if keyed and selective:
            shaped = newest_by_key(shaped, key)
        if up_to_date and adds_no_column(shaped, table.current().schema):
            report.lsn_end, report.bookmark, report.status = saved.get("lsn"), saved, "completed"
            return report
        shaped = shaped.checkpoint(eager=True)
        report.rejects = table.write_aside(aside)
        bookmark = dict(saved)
        if stats["lsn"] is not None:
            bookmark["lsn"] = max(int(stats["lsn"]), int(saved.get("lsn") or 0))
            if resume:
                bookmark["positions"] = remember_positions(classified.select("lsn"), saved.get("positions", []), f"{table.path}/_positions")
                bookmark["landings"] = landings
        commit = {"bookmark": {bookmark_key: bookmark}, "batch": batch, "set_aside": report.rejects}

        def choose(current):
            if current is None:
                return shaped, 0
            effective, removed = merge_rows(current, shaped, key)
            return effective, removed.count() if hard_delete else 0

        if mode == "append":
            table.append(shaped.select(*_visible(shaped)), **commit)
        elif mode == "overwrite":
            table.overwrite(shaped, **commit)
        else:
            report.rows_deleted = int(table.put_rows(shaped.select(*[_q(k) for k in key]), key, choose, **commit))
        if hard_delete and keyed:
            report.keys_deleted = shaped.where(F.col(DELETED)).count()
        report.rows_read = int(stats["n"] or 0)
        report.rows_upserted = int(upserted.get.get("n") or 0) if selective else stats["upserts"]
        report.lsn_end = bookmark.get("lsn")
        report.bookmark = bookmark
        report.status = "completed"
    except BaseException as e:
        report.fail(e)
        raise
    finally:
        report.duration_seconds = time.monotonic() - started
    return report
