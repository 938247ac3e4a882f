"""Loading profiles into a table store: backfill, weekly loads, upserts, exports.

A store is a folder with
- ``profiles/``: profile rows in Parquet, partitioned by ``load``, the name of
  the load that wrote them (a backfill batch's lower stamp, a snapshot name or
  a stream batch id). Rewriting one load replaces only its partition, so a
  replayed batch never duplicates rows.
- ``rejects/``: ``index_path, line_no, path, date_update, reason`` per load.
- ``cursor/``: the append-only cursor table ``(_id, date)``.
- ``editions/``: loads of index files that are overwritten in place, with the
  modification times they had.
- ``merged/``: tables kept current by merging (see :class:`Merged`).
- ``decoded/``: file versions decoded once, partitioned by the month of their
  stamp, so each batch reads only the months it covers.

Data is written before the cursor moves; a stop between the two replays the
batch into the same partition.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.functions.stamps import START_STAMP
from driftline.operators import incremental
from driftline.operators import profiles as P
from driftline.operators.floats import current
from driftline.operators.joins import materialize
from driftline.sources import fetch, index, netcdf
from driftline.sources.netcdf import VariableRequest

# Files of a month's decoded versions.
MONTH_FILES = 8
# A backfill writes at least so many batches at once, and all in at most so many jobs.
JOB_BATCHES, MOST_JOBS = 8, 16
REJECT_COLUMNS = ("index_path", "line_no", "path", "date_update", "reason")
# The twelve required variables of a profile row, with the rank of one profile.
REQUIRED = tuple(P.Var(n, s, 1 if n in ("PRES", "TEMP", "PSAL") else 0) for n, s in P.REQUIRED_VARIABLES)


@dataclass(frozen=True)
class Store:
    root: str
    cursor_dir: str | None = None

    @property
    def profiles(self) -> str:
        return f"{self.root}/profiles"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def cursor(self) -> str:
        return self.cursor_dir or f"{self.root}/cursor"

    @property
    def editions(self) -> str:
        return f"{self.root}/editions"

    @property
    def decoded(self) -> str:
        return f"{self.root}/decoded"

    def merged(self, name: str) -> str:
        return f"{self.root}/merged/{name}"


def _write_partition(df: DataFrame, path: str, load: str) -> None:
    """Replace what ``load`` wrote before, also when it has no rows any more."""
    df.write.mode("overwrite").parquet(f"{path}/load={load}")


_EMPTY_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _append_partitions(df: DataFrame, path: str) -> None:
    """Add rows to the partitions that their ``load`` names. Large loads are
    split over several tasks, small ones get one file."""
    df.hint("rebalance", F.col("load")).write.mode("append").partitionBy("load").parquet(path)


def _clear(spark: SparkSession, store: Store, stopped: Column) -> None:
    """Empty the partitions of the loads that ``stopped`` chooses, which a run
    wrote that didn't finish."""
    for path in (store.profiles, store.rejects):
        try:
            table = spark.read.parquet(path)
        except AnalysisException as err:
            if err.getCondition() not in _EMPTY_TABLE:
                raise
            continue
        nothing = spark.createDataFrame([], table.drop("load").schema)
        for row in table.where(stopped).select("load").distinct().collect():
            _write_partition(nothing, path, row["load"])


def read_profiles(spark: SparkSession, store: Store, with_load: bool = False) -> DataFrame:
    """The store's profile rows; an empty table when no rows were written yet."""
    try:
        df = spark.read.parquet(store.profiles)
    except AnalysisException as err:
        if err.getCondition() not in _EMPTY_TABLE:
            raise
        df = spark.createDataFrame([], P.profile_schema().add("load", "string"))
    return df if with_load else df.drop("load")


def seed_cursor(spark: SparkSession, store: Store, progress: DataFrame) -> None:
    """Start a store's cursor table from an existing cursor log."""
    progress.select(F.col("_id").cast("int"), F.col("date").cast("string")).coalesce(1).write.mode(
        "append"
    ).parquet(store.cursor)


def load_cursor(spark: SparkSession, store: Store) -> str:
    return incremental.cursor_value(incremental.read_cursor_table(spark, store.cursor))


def stage_decoded(spark: SparkSession, nc_files: DataFrame, store: Store, after: str, until: str | None = None) -> DataFrame:
    """Decode every file version with a stamp after ``after``, up to ``until``,
    once (profile 0, the required variables) and write it partitioned by stamp
    month. The bounds reach the file scan, so versions loaded before aren't read."""
    variables = P._variables_of(P.PROFILE_FIELDS, ())
    requests = [VariableRequest(v.name, v.spark_type(False)) for v in variables]
    pending = nc_files.where(F.col("version") > F.lit(after))
    if until is not None:
        pending = pending.where(F.col("version") <= F.lit(until))
    decoded = netcdf.decode(netcdf.file_versions(pending), requests, first_profile=True)
    staged = decoded.dropDuplicates(["url", "version"]).withColumn("month", F.substring("version", 1, 6))
    # A busy month is split over several tasks and files.
    staged = staged.repartition("month", F.pmod(F.xxhash64("url"), F.lit(MONTH_FILES)))
    staged.write.mode("overwrite").partitionBy("month").parquet(store.decoded)
    return spark.read.schema(staged.schema).parquet(store.decoded)


def _decoded_for(decoded: DataFrame, lower: str | None, upper: str | None) -> DataFrame:
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (F.col("month") >= F.lit(lower[:6]))
    if upper is not None:
        cond = cond & (F.col("month") <= F.lit(upper[:6]))
    return decoded.where(cond).drop("month")


def write_load(attached: DataFrame, store: Store, load: str, keep: Sequence[str] = (), rows_of: DataFrame | None = None) -> None:
    """Write a load's profile rows and rejects from its decoded, joined entries.
    ``rows_of`` are the entries to take rows from, if not all."""
    attached = materialize(attached)
    rows = P.convert(attached if rows_of is None else rows_of, P.PROFILE_FIELDS, keep)
    _write_partition(rows, store.profiles, load)
    _write_partition(attached.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), store.rejects, load)


def write_loads(attached: DataFrame, store: Store, keep: Sequence[str] = (), rows_of: DataFrame | None = None) -> None:
    """As :func:`write_load` for several loads at once: each entry's ``load`` names
    its own. Adds to what these loads have."""
    attached = materialize(attached)
    _append_partitions(P.convert(attached if rows_of is None else rows_of, P.PROFILE_FIELDS, [*keep, "load"]), store.profiles)
    _append_partitions(attached.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS, "load"), store.rejects)


def backfill(
    spark: SparkSession,
    lines: DataFrame,
    nc_files: DataFrame | None,
    store: Store,
    size: int = incremental.DEFAULT_BATCH_SIZE,
    max_batches: int | None = None,
    decoded: DataFrame | None = None,
    keep: Sequence[str] = (),
    fetch_options: Mapping[str, Any] | None = None,
) -> list[incremental.Batch]:
    """Load the global index in batches ordered by stamp, from the store's cursor.

    Each batch's rows and rejects go to the partition named by its lower
    stamp, and its upper stamp is saved as the cursor after that. One job writes
    several consecutive batches, more of them the more there are, as each job
    reads the index anew. A run that starts before their cursors were saved
    writes them again, also if they have other bounds now. ``max_batches`` stops early (a resumed run continues from the saved
    cursor). Without a file table, each batch's files are fetched by their URLs
    with ``fetch_options`` (see :func:`driftline.sources.fetch.fetch`). Returns
    the batches done in this run."""
    cursor = load_cursor(spark, store)
    checked = index.entries_with_checks(lines).where(~index.is_weekly(F.col("index_path")))
    checked = materialize(checked)
    loadable = checked.where(F.col("reason").isNull())
    plan = incremental.plan_batches(loadable, cursor, size)
    if max_batches is not None:
        plan = plan[:max_batches]
    if plan and decoded is None and nc_files is not None:
        decoded = stage_decoded(spark, nc_files, store, plan[0].lower, plan[-1].upper)
    if plan:
        _clear(spark, store, F.col("load").startswith("b") & (F.col("load") >= F.lit(f"b{cursor}")))
    step = max(JOB_BATCHES, -(-len(plan) // MOST_JOBS))
    for part in (plan[at : at + step] for at in range(0, len(plan), step)):
        lower, upper = part[0].lower, part[-1].upper
        in_part = loadable.where((F.col("date_update") > F.lit(lower)) & (F.col("date_update") <= F.lit(upper)))
        if decoded is not None:
            files = _decoded_for(decoded, lower, upper)
        else:
            files = P.decode_for(fetch.fetch_versions(in_part, **(fetch_options or {})), REQUIRED)
        lowers = F.array(*[F.lit(b.lower) for b in part])
        batch = F.array_max(F.filter(lowers, lambda b: b < F.col("date_update")))
        write_loads(P.attach_decoded(in_part, files, REQUIRED).withColumn("load", F.concat(F.lit("b"), batch)), store, keep)
        incremental.cursor_append(spark, store.cursor, [b.upper for b in part], current=lower)
    if cursor == START_STAMP or plan:
        # Entries that can never load (bad lines) are recorded once per run.
        early = checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
        _write_partition(early, store.rejects, "index-checks")
    return plan


def snapshot_name(index_path: str) -> str:
    return index_path.rstrip("/").rsplit("/", 1)[-1]


def snapshot_load(index_path: str, load_id: str) -> str:
    """Name of one load of a snapshot. Snapshots of one name in different folders
    are different loads."""
    digest = hashlib.sha256(f"{index_path}\n{load_id}".encode()).hexdigest()
    return f"w{snapshot_name(index_path)}-{digest[:16]}"


def files_for(
    checked: DataFrame, nc_files: DataFrame | None, decoded: DataFrame | None = None, fetch_options: Mapping[str, Any] | None = None
) -> DataFrame:
    """The decoded files that checked entries name: from a table of files decoded
    before, from the file table, or fetched by URL."""
    loadable = checked.where(F.col("reason").isNull())
    if decoded is not None:
        if "month" not in decoded.columns:
            return decoded
        months = loadable.select(F.substring("date_update", 1, 6).alias("month")).distinct()
        return decoded.join(months, "month", "left_semi").drop("month")
    if nc_files is None:
        return P.decode_for(fetch.fetch_versions(loadable, **(fetch_options or {})), REQUIRED)
    # The range of stamps reaches the file scan.
    stamps = loadable.agg(F.min("date_update").alias("lo"), F.max("date_update").alias("hi")).first()
    nc_files = nc_files.where(F.col("version").between(stamps["lo"] or "", stamps["hi"] or ""))
    keys = loadable.select(F.col("path").alias("url"), F.col("date_update").alias("version")).distinct()
    return P.decode_for(nc_files, REQUIRED, keys=keys)


def weekly_load(
    spark: SparkSession,
    lines: DataFrame,
    nc_files: DataFrame | None,
    store: Store,
    snapshot: str | Sequence[str],
    decoded: DataFrame | None = None,
    skip_loaded: bool = False,
    load_id: str | None = None,
    fetch_options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Load every entry of a weekly snapshot, whatever its stamp, then move
    the cursor to the snapshot's greatest valid stamp if that is newer. Several
    snapshots are loaded at once, with the rows that one after another in order
    of path would give.

    Each call appends, also for a snapshot loaded before. To repeat a load that
    was stopped, give it the same ``load_id``: it then replaces what it wrote.
    With ``skip_loaded``, an entry is appended only when no row with the same
    (path, dateUpdate) is in the store yet; the store then keeps ``path``.
    Without a file table, the files are fetched by their URLs with
    ``fetch_options``. Returns the rows appended."""
    names = [snapshot] if isinstance(snapshot, str) else list(snapshot)
    named = [(name, snapshot_load(name, load_id or uuid.uuid4().hex)) for name in names]
    these = F.col("load").isin([load for _, load in named])
    checked = index.entries_with_checks(lines.where(F.col("index_path").isin(names)))
    checked = materialize(checked.join(F.broadcast(spark.createDataFrame(named, "index_path string, load string")), "index_path"))
    latest = checked.where(F.col("reason").isNull()).agg(F.max("date_update")).first()[0]
    if latest is None:
        return spark.createDataFrame([], P.profile_schema())
    attached = materialize(P.attach_decoded(checked, files_for(checked, nc_files, decoded, fetch_options), REQUIRED))
    if load_id is not None:
        _clear(spark, store, these)
    new = _skip_loaded(spark, attached, store) if skip_loaded else None
    write_loads(attached, store, ("path",) if skip_loaded else (), rows_of=new)
    incremental.cursor_save(spark, store.cursor, latest)
    return read_profiles(spark, store, with_load=True).where(these).drop("load")


def load_changed(
    spark: SparkSession, pattern: str, nc_files: DataFrame | None, store: Store, fetch_options: Mapping[str, Any] | None = None
) -> list[str]:
    """Load each index file matching ``pattern`` whose modification time differs
    from that of its last load, older times included, as :func:`weekly_load`
    does. Returns their paths.

    Call it as often as the files should be looked at. Rows from what a file
    held before stay. A file whose load was stopped is loaded again, in place of
    what the stopped load wrote."""
    files = spark.read.format("binaryFile").load(pattern)
    found = files.select(
        F.col("_metadata.file_path").alias("index_path"), F.unix_micros("_metadata.file_modification_time").alias("modified")
    )
    schema = "index_path string, modified long, number int"
    last = _read_or_empty(spark, store.editions, schema).groupBy("index_path").agg(F.max(F.struct("number", "modified")).alias("last"))
    changed = found.join(last, "index_path", "left").where(~F.col("modified").eqNullSafe(F.col("last.modified")))
    # One short row per watched file.
    changed = changed.select("index_path", "modified", (F.coalesce("last.number", F.lit(0)) + 1).alias("number"))
    lines = index.read_index_files(spark, pattern)
    loaded = changed.orderBy("modified", "index_path").collect()
    for row in loaded:
        weekly_load(spark, lines, nc_files, store, row["index_path"], load_id=str(row["number"]), fetch_options=fetch_options)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(store.editions)
    return [row["index_path"] for row in loaded]


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store; empty where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in _EMPTY_TABLE:
            raise
        return spark.createDataFrame([], schema)


def _skip_loaded(spark: SparkSession, attached: DataFrame, store: Store) -> DataFrame:
    """Converting entries whose (path, stamp) is not in the store yet, once
    each: from the first snapshot that lists it."""
    same = Window.partitionBy("path", "date_update").orderBy("index_path", "line_no")
    new = attached.where(F.col("reason").isNull()).withColumn("_rank", F.row_number().over(same)).where("_rank = 1").drop("_rank")
    stored = read_profiles(spark, store)
    if "path" in stored.columns:
        loaded = stored.select("path", F.col("dateUpdate").alias("date_update")).distinct()
        new = new.join(loaded, ["path", "date_update"], "left_anti")
    return materialize(new)


def weekly_snapshots(lines: DataFrame) -> list[str]:
    """Weekly snapshot paths in path order (one short row per index file)."""
    rows = (
        lines.where(index.is_weekly(F.col("index_path"))).select("index_path").distinct().orderBy("index_path").collect()
    )
    return [r["index_path"] for r in rows]


def newest_snapshot(lines: DataFrame) -> str | None:
    """The weekly snapshot with the greatest path of those with a loadable entry."""
    weekly = index.loadable_entries(lines.where(index.is_weekly(F.col("index_path"))))
    return weekly.agg(F.max("index_path")).first()[0]


class Merged:
    """A table kept current by merging rows into it, in a folder of its own.

    A merge writes its rows as a new part and then lists that in ``parts``; so one
    that was stopped leaves no trace, and readers never see half of one. Whenever
    the last ``PARTS`` parts went through equally many rewrites, they become one.
    So a row is rewritten only as often as the logarithm of the number of merges.
    Readers combine what is left. Only one writer may merge at a time.

    ``combine`` gives the merged rows of old and new ones, grouped by path. It
    must not depend on the order of merges, nor on rows that come twice, and must
    take its own result as old rows."""

    PARTS = 16

    def __init__(self, spark: SparkSession, folder: str, combine: Callable[[DataFrame], DataFrame] = current):
        self.spark, self.folder, self.combine = spark, folder, combine
        self._written: list[tuple[int, int, int]] | None = None

    def _parts(self) -> list[tuple[int, int, int]]:
        """Number, first replaced number and rewrites of the parts that count: a
        few short rows per merge."""
        listed = _read_or_empty(self.spark, f"{self.folder}/parts", "part int, first int, rewrites int")
        found: list[tuple[int, int, int]] = []
        for row in sorted(tuple(r) for r in listed.collect()):
            found = [*(p for p in found if p[0] < row[1]), row]
        return found

    def _read(self, parts: list[tuple[int, int, int]]) -> DataFrame:
        rows = self.spark.read.parquet(*(f"{self.folder}/rows/part={p}" for p, _, _ in parts))
        return self.combine(rows) if len(parts) > 1 else rows

    def read(self) -> DataFrame | None:
        """The table; None before the first merge."""
        parts = self._parts()
        return self._read(parts) if parts else None

    def _add(self, rows: DataFrame, replaced: list[tuple[int, int, int]]) -> None:
        """Write ``rows`` as a part in place of the last ones, ``replaced``."""
        number = self._written[-1][0] + 1 if self._written else 1
        part = (number, replaced[0][1], replaced[0][2] + 1) if replaced else (number, number, 0)
        rows.write.mode("overwrite").parquet(f"{self.folder}/rows/part={number}")
        listed = self.spark.createDataFrame([part], "part int, first int, rewrites int")
        listed.coalesce(1).write.mode("append").parquet(f"{self.folder}/parts")
        self._written = [*self._written[: len(self._written) - len(replaced)], part]

    def merge(self, incoming: DataFrame) -> None:
        if self._written is None:
            self._written = self._parts()
        incoming = materialize(self.combine(incoming))
        if incoming.isEmpty():
            return
        self._add(incoming, [])
        while len(last := self._written[-self.PARTS :]) == self.PARTS and last[0][2] == last[-1][2]:
            self._add(self._read(last), last)


def export_json(profiles: DataFrame, path: str) -> DataFrame:
    """Write profile rows as JSON records and read them back with their schema."""
    profiles.write.mode("overwrite").json(path)
    return profiles.sparkSession.read.schema(profiles.schema).json(path)


def profile_line(profiles: DataFrame) -> DataFrame:
    """Key and position of each profile as one comma-separated text line."""
    parts = ["platformNumber", "cycleNumber", "dateUpdate", "juld", "latitude", "longitude"]
    return profiles.select(F.concat_ws(",", *[F.col(c).cast("string") for c in parts]).alias("value"))


def export_text(profiles: DataFrame, path: str) -> DataFrame:
    profile_line(profiles).write.mode("overwrite").text(path)
    return profiles.sparkSession.read.text(path).select(F.col("value").alias("line"))
