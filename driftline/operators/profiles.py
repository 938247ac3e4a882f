"""Convert index entries and their files into typed profile rows.

A converter is an ordered list of fields. Each field names its output column
and Spark type, the column expression that computes it, and the variables (with
their stored NetCDF types) that expression reads. Converting one list of
entries:

1. Entries that already failed an index check keep their reason
   (``short_row``, ``bad_stamp``, ``no_root``).
2. The file table is decoded once, reading values only of the variables the
   fields use (the other required ones are only checked for existence and
   type) and only profile 0 unless every profile is wanted; stored copies of
   one version are dropped on the decoded (smaller) rows.
3. Loadable entries join their file version on ``(path, date_update) =
   (url, version)``. Both sides are hashed on that key, which is unique per
   file version, so no key is hot. The decoded side's partitioning from the
   de-duplication is reused by the join.
4. The first failing check gives the reason: ``absent``, ``unreadable``,
   ``missing_variable``, ``wrong_type``, ``no_profiles``. Rows without a
   reason become profile rows; a required field that is null drops the row too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.text import trim_chars
from driftline.sources import netcdf
from driftline.sources.netcdf import VariableRequest

# The twelve variables of the standard profile row and their stored types.
REQUIRED_VARIABLES = (
    ("PLATFORM_NUMBER", "char"),
    ("PROJECT_NAME", "char"),
    ("CYCLE_NUMBER", "int"),
    ("PLATFORM_TYPE", "char"),
    ("FLOAT_SERIAL_NO", "char"),
    ("JULD", "double"),
    ("LATITUDE", "double"),
    ("LONGITUDE", "double"),
    ("CONFIG_MISSION_NUMBER", "int"),
    ("PRES", "float"),
    ("TEMP", "float"),
    ("PSAL", "float"),
)

# Reasons, in the order checks apply.
INDEX_REASONS = ("short_row", "bad_stamp", "no_root")
FILE_REASONS = ("absent", "unreadable", "missing_variable", "wrong_type", "no_profiles")


@dataclass(frozen=True)
class Var:
    """A variable a field reads: name, stored type and rank of one profile.

    ``rank`` counts dimensions after the profile dimension is taken and char
    data is joined into text: 0 for JULD or PLATFORM_NUMBER, 1 for PRES.
    """

    name: str
    stored: str
    rank: int

    def spark_type(self, all_profiles: bool) -> T.DataType:
        leaf: T.DataType
        if self.stored == "char":
            leaf = T.StringType()
        elif self.stored in ("byte", "short", "int"):
            leaf = T.IntegerType()
        else:
            leaf = T.DoubleType()
        for _ in range(self.rank + (1 if all_profiles else 0)):
            leaf = T.ArrayType(leaf)
        return leaf


@dataclass(frozen=True)
class Field:
    """One output column of a converter.

    ``expr`` builds the value from decoded variable columns (named after the
    variable) and entry columns (``path``, ``date_update``, ``index_path``,
    ``line_no``, ``n_levels``, ``n_prof``). ``required`` drops a row whose
    value is null, as a user extractor that returns no value does.
    """

    name: str
    dtype: T.DataType
    expr: Callable[[], Column]
    variables: tuple[Var, ...] = field(default_factory=tuple)
    required: bool = False


def _var(name: str, stored: str, rank: int) -> Var:
    return Var(name, stored, rank)


TEXT_RANK = 0
SCALAR_RANK = 0
LEVEL_RANK = 1


def text_field(name: str, variable: str) -> Field:
    return Field(name, T.StringType(), lambda: trim_chars(F.col(variable)), (_var(variable, "char", TEXT_RANK),))


def scalar_field(name: str, variable: str, stored: str, dtype: T.DataType) -> Field:
    return Field(name, dtype, lambda: F.col(variable).cast(dtype), (_var(variable, stored, SCALAR_RANK),))


def level_field(name: str, variable: str, stored: str = "float") -> Field:
    """All N_LEVELS values of one profile, widened exactly to double."""
    return Field(name, T.ArrayType(T.DoubleType()), lambda: F.col(variable), (_var(variable, stored, LEVEL_RANK),))


def entry_field(name: str, dtype: T.DataType, expr: Callable[[], Column], required: bool = False) -> Field:
    return Field(name, dtype, expr, (), required)


# The standard profile row: names, case and order are part of the table.
PROFILE_FIELDS = (
    scalar_field("juld", "JULD", "double", T.DoubleType()),
    scalar_field("cycleNumber", "CYCLE_NUMBER", "int", T.IntegerType()),
    text_field("floatSerialNo", "FLOAT_SERIAL_NO"),
    level_field("PRES", "PRES"),
    level_field("TEMP", "TEMP"),
    level_field("PSAL", "PSAL"),
    scalar_field("longitude", "LONGITUDE", "double", T.DoubleType()),
    scalar_field("latitude", "LATITUDE", "double", T.DoubleType()),
    scalar_field("configMissionNumber", "CONFIG_MISSION_NUMBER", "int", T.IntegerType()),
    text_field("platformType", "PLATFORM_TYPE"),
    text_field("projectName", "PROJECT_NAME"),
    text_field("platformNumber", "PLATFORM_NUMBER"),
    entry_field("dateUpdate", T.StringType(), lambda: F.col("date_update")),
)
PROFILE_COLUMNS = tuple(f.name for f in PROFILE_FIELDS)


def profile_schema() -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dtype) for f in PROFILE_FIELDS])


def _variables_of(fields: Sequence[Field], extra: Sequence[Var]) -> list[Var]:
    seen: dict[str, Var] = {}
    for f in fields:
        for v in f.variables:
            seen.setdefault(v.name, v)
    for v in extra:
        seen.setdefault(v.name, v)
    return list(seen.values())


def decode_for(
    nc_files: DataFrame,
    variables: Sequence[Var],
    all_profiles: bool = False,
    check: Sequence[Var] = (),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Decoded file versions with the given variables, copies removed. The
    ``check`` variables are only looked up (existence and stored type);
    ``keys`` (``url, version``) limits decoding to those versions."""
    requests = [VariableRequest(v.name, v.spark_type(all_profiles)) for v in variables]
    return netcdf.decode_versions(
        nc_files, requests, keys=keys, first_profile=not all_profiles, check=[v.name for v in check]
    )


def _file_reason(checked: Sequence[Var], present_only: Sequence[Var] = ()) -> Column:
    """First failing file check, given the variables that must exist with
    their stored type (``checked``)."""
    missing = F.lit(False)
    wrong = F.lit(False)
    for v in checked:
        missing = missing | ~F.coalesce(F.map_contains_key("nc_types", F.lit(v.name)), F.lit(False))
        wrong = wrong | (F.col("nc_types")[v.name] != F.lit(v.stored))
    for v in present_only:
        missing = missing | ~F.coalesce(F.map_contains_key("nc_types", F.lit(v.name)), F.lit(False))
    return (
        F.when(F.col("url").isNull(), F.lit("absent"))
        .when(F.col("error").isNotNull(), F.lit("unreadable"))
        .when(missing, F.lit("missing_variable"))
        .when(wrong, F.lit("wrong_type"))
        .when(F.coalesce(F.col("n_prof"), F.lit(0)) <= 0, F.lit("no_profiles"))
    )


def needed_variables(fields: Sequence[Field], required_variables: Sequence[Var] | None) -> list[Var]:
    return list(required_variables) if required_variables is not None else _variables_of(fields, ())


def attach(
    checked_entries: DataFrame,
    nc_files: DataFrame,
    fields: Sequence[Field] = PROFILE_FIELDS,
    *,
    extra_variables: Sequence[Var] = (),
    required_variables: Sequence[Var] | None = None,
    all_profiles: bool = False,
    with_index_rejects: bool = True,
) -> DataFrame:
    """Entries with their decoded file and a ``reason`` column.

    ``checked_entries`` comes from :func:`index.entries_with_checks`.
    ``required_variables`` must exist with their stored type for a row to
    convert (default: every variable the fields read). ``extra_variables`` are
    decoded too but not checked. Rejected rows keep null variables. Without
    ``with_index_rejects`` the entries that failed an index check are left out,
    which is all a job that only converts needs.
    """
    variables = _variables_of(fields, extra_variables)
    needed = needed_variables(fields, required_variables)
    files = decode_for(nc_files, variables, all_profiles, check=needed)
    return attach_decoded(checked_entries, files, needed, with_index_rejects)


def attach_decoded(
    checked_entries: DataFrame, files: DataFrame, needed: Sequence[Var], with_index_rejects: bool = True
) -> DataFrame:
    """As :func:`attach`, for files decoded (and de-duplicated) beforehand."""
    loadable = checked_entries.where(F.col("reason").isNull()).drop("reason")
    early = checked_entries.where(F.col("reason").isNotNull())
    joined = loadable.join(
        files,
        (loadable["path"] == files["url"]) & (loadable["date_update"] == files["version"]),
        "left",
    )
    with_reason = joined.withColumn("reason", _file_reason(needed))
    if not with_index_rejects:
        return with_reason
    # Rows rejected by the index checks never reach the join (their keys may be
    # null, which would all hash to one task); add them back with null files.
    missing_cols = [c for c in with_reason.columns if c not in early.columns]
    early_full = early.select(
        *early.columns, *[F.lit(None).cast(with_reason.schema[c].dataType).alias(c) for c in missing_cols]
    )
    return with_reason.unionByName(early_full)


def convert(attached: DataFrame, fields: Sequence[Field] = PROFILE_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Rows that convert, as the fields in order (plus ``keep`` columns)."""
    ok = attached.where(F.col("reason").isNull())
    for f in fields:
        if f.required:
            ok = ok.where(f.expr().isNotNull())
    return ok.select(*[f.expr().cast(f.dtype).alias(f.name) for f in fields], *keep)


def rejects(attached: DataFrame) -> DataFrame:
    """Entries that give no row, with their reason."""
    return attached.where(F.col("reason").isNotNull()).select(
        "index_path", "line_no", "path", "date_update", "reason"
    )


def all_profiles(attached: DataFrame) -> DataFrame:
    """One row per (converting entry, profile index) for ``attach(...,
    all_profiles=True)`` input; profile ``p`` takes element ``p`` of every
    variable along N_PROF."""
    ok = attached.where(F.col("reason").isNull())
    per_profile = [name for name, _ in REQUIRED_VARIABLES]
    zipped = F.arrays_zip(*[F.col(n).alias(n) for n in per_profile])
    exploded = ok.select("*", F.posexplode(zipped).alias("profile", "_p"))
    for name in per_profile:
        exploded = exploded.withColumn(name, F.col("_p")[name])
    return exploded.select(
        *[f.expr().cast(f.dtype).alias(f.name) for f in PROFILE_FIELDS], F.col("profile").cast("int")
    )
