"""Jobs that fetch, decode and convert the files that index entries name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.text import empty_to_null, trim_chars, trim_chars_array
from driftline.operators import profiles as P
from driftline.operators.joins import keep_listed
from driftline.sources import archive, index, netcdf
from driftline.sources.netcdf import VariableRequest

TEXT_VARIABLES = ("PLATFORM_NUMBER", "PROJECT_NAME", "PLATFORM_TYPE", "FLOAT_SERIAL_NO")
LEVEL_VARIABLES = ("PRES", "TEMP", "PSAL")
REQUIRED = tuple(
    P.Var(name, stored, 1 if name in LEVEL_VARIABLES else 0) for name, stored in P.REQUIRED_VARIABLES
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.index_lines(spark, tables_dir)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.nc_files(spark, tables_dir)


def attached(
    spark: SparkSession,
    tables_dir: str,
    fields=P.PROFILE_FIELDS,
    extra=(),
    required=REQUIRED,
    all_profiles: bool = False,
    with_index_rejects: bool = True,
) -> DataFrame:
    """All entries of all index files with their decoded file and reason
    (without those rejected by index checks unless ``with_index_rejects``)."""
    return P.attach(
        index.entries_with_checks(_lines(spark, tables_dir)),
        _files(spark, tables_dir),
        fields,
        extra_variables=extra,
        required_variables=required,
        all_profiles=all_profiles,
        with_index_rejects=with_index_rejects,
    )


def _converting(spark: SparkSession, tables_dir: str, fields=P.PROFILE_FIELDS, **options) -> DataFrame:
    return attached(spark, tables_dir, fields, with_index_rejects=False, **options)


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard 13-column profile row of every converting entry."""
    return P.convert(_converting(spark, tables_dir))


def profiles_with(spark: SparkSession, tables_dir: str, keep=(), extra=()) -> DataFrame:
    """Profile rows plus entry or decoded columns named in ``keep``."""
    return P.convert(_converting(spark, tables_dir, extra=extra), P.PROFILE_FIELDS, keep)


def converted(spark: SparkSession, tables_dir: str, fields, keep=(), extra=()) -> DataFrame:
    """Rows of converting entries (all twelve variables present and typed) as
    the given fields only; the decoder reads just the values those need."""
    return P.convert(_converting(spark, tables_dir, fields, extra=extra), fields, keep)


def profile_fields(*names: str) -> tuple:
    """The standard profile fields with these names, in the standard order."""
    return tuple(f for f in P.PROFILE_FIELDS if f.name in names)


def all_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per (converting entry, profile index)."""
    return P.all_profiles(_converting(spark, tables_dir, all_profiles=True))


def profile_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry that yields no profile row, with the first reason."""
    return P.rejects(attached(spark, tables_dir))


def rejects_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected entries per institution (from the entry's own line) and reason."""
    rejected = attached(spark, tables_dir).where(F.col("reason").isNotNull())
    institution = empty_to_null(F.get(index.split_fields(F.col("text")), 6))
    return rejected.groupBy(institution.alias("institution"), "reason").agg(F.count(F.lit(1)).alias("n"))


# A user's field list: path, platform, cycle, level count and surface pressure.
CONVERT_FIELDS = (
    P.entry_field("path", T.StringType(), lambda: F.col("path")),
    P.text_field("platform", "PLATFORM_NUMBER"),
    P.scalar_field("cycle", "CYCLE_NUMBER", "int", T.IntegerType()),
    P.entry_field("n_levels", T.IntegerType(), lambda: F.col("n_levels")),
    P.Field(
        "surface_pres",
        T.DoubleType(),
        lambda: F.get(F.col("PRES"), 0),
        (P.Var("PRES", "float", 1),),
    ),
)


def convert_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a user's ordered field list; only the variables it reads must exist."""
    return P.convert(_converting(spark, tables_dir, CONVERT_FIELDS, required=None), CONVERT_FIELDS)


def _kelvin(values):
    return F.transform(values, lambda v: F.when(v != F.lit(99999.0), v + F.lit(273.15)))


CUSTOM_CONVERSION_FIELDS = (
    P.text_field("platformNumber", "PLATFORM_NUMBER"),
    P.scalar_field("cycleNumber", "CYCLE_NUMBER", "int", T.IntegerType()),
    P.entry_field("dateUpdate", T.StringType(), lambda: F.col("date_update")),
    P.Field("TEMP_K", T.ArrayType(T.DoubleType()), lambda: _kelvin(F.col("TEMP")), (P.Var("TEMP", "float", 1),)),
)


def custom_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature in kelvin with the fill value masked, as a user conversion."""
    return P.convert(_converting(spark, tables_dir, CUSTOM_CONVERSION_FIELDS), CUSTOM_CONVERSION_FIELDS)


def _file_mode():
    name = F.element_at(F.split(F.col("path"), "/", -1), -1)
    return F.when(name.startswith("D"), F.lit("D"))


CUSTOM_EXTRACTOR_FIELDS = (
    P.text_field("platformNumber", "PLATFORM_NUMBER"),
    P.scalar_field("cycleNumber", "CYCLE_NUMBER", "int", T.IntegerType()),
    P.entry_field("dateUpdate", T.StringType(), lambda: F.col("date_update")),
    P.entry_field("mode", T.StringType(), _file_mode, required=True),
)


def custom_extractor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep delayed-mode files only, via a field computed from the entry."""
    return P.convert(_converting(spark, tables_dir, CUSTOM_EXTRACTOR_FIELDS), CUSTOM_EXTRACTOR_FIELDS)


# ---------------------------------------------------------------- fetching


def fetch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of the file version each entry names; ``error = 'absent'`` when
    no version is stored. Stored copies count once, and only the bytes of listed
    versions are shuffled."""
    entries = index.entries(_lines(spark, tables_dir)).where(F.col("path").isNotNull())
    listed = entries.select(F.col("path").alias("url"), F.col("date_update").alias("version"))
    stored = keep_listed(netcdf.file_versions(_files(spark, tables_dir)), listed, ["url", "version"]).dropDuplicates(["url", "version"])
    joined = entries.join(
        stored, (entries["path"] == stored["url"]) & (entries["date_update"] == stored["version"]), "left"
    )
    return joined.select(
        "index_path",
        "line_no",
        "path",
        "date_update",
        "content",
        F.when(F.col("url").isNull(), F.lit("absent")).alias("error"),
    )


def _entries_with_status(spark: SparkSession, tables_dir: str, catalog: bool = False) -> DataFrame:
    entries = index.entries(_lines(spark, tables_dir)).where(F.col("path").isNotNull())
    decoded = netcdf.decode_versions(_files(spark, tables_dir), catalog=catalog)
    return entries.join(
        decoded, (entries["path"] == decoded["url"]) & (entries["date_update"] == decoded["version"]), "left"
    )


def drop_unreadable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose file version exists and reads as a classic NetCDF file."""
    joined = _entries_with_status(spark, tables_dir)
    return joined.where(F.col("url").isNotNull() & F.col("error").isNull()).select(
        "index_path", "line_no", "path", "date_update"
    )


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable entries whose file has all twelve required variable names."""
    joined = _entries_with_status(spark, tables_dir, catalog=True)
    names = F.transform(F.col("variables"), lambda v: v["variable"])
    has_all = F.forall(
        F.array(*[F.lit(name) for name, _ in P.REQUIRED_VARIABLES]), lambda n: F.array_contains(names, n)
    )
    return joined.where(F.col("url").isNotNull() & F.col("error").isNull() & has_all).select(
        "index_path", "line_no", "path", "date_update"
    )


# ---------------------------------------------------------------- decoding


def _decoded(spark: SparkSession, tables_dir: str, requests=(), **options) -> DataFrame:
    return netcdf.decode_versions(_files(spark, tables_dir), requests, **options)


def netcdf_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen variables of every file version in full, at any rank."""
    requests = [
        VariableRequest("LATITUDE", netcdf.DOUBLES),
        VariableRequest("LONGITUDE", netcdf.DOUBLES),
        VariableRequest("JULD", netcdf.DOUBLES),
        VariableRequest("CYCLE_NUMBER", netcdf.INTS),
        VariableRequest("PLATFORM_NUMBER", netcdf.TEXTS),
        VariableRequest("PRES", netcdf.DOUBLE_GRID),
        VariableRequest("TEMP", netcdf.DOUBLE_GRID),
        VariableRequest("PSAL", netcdf.DOUBLE_GRID),
    ]
    decoded = _decoded(spark, tables_dir, requests)
    return decoded.select(
        "url",
        "version",
        "LATITUDE",
        "LONGITUDE",
        "JULD",
        "CYCLE_NUMBER",
        trim_chars_array(F.col("PLATFORM_NUMBER")).alias("PLATFORM_NUMBER"),
        "PRES",
        "TEMP",
        "PSAL",
        "error",
    )


def netcdf_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable file as a dataset: global attributes, dimensions and
    longitude and latitude of all profiles."""
    requests = [VariableRequest("LONGITUDE", netcdf.DOUBLES), VariableRequest("LATITUDE", netcdf.DOUBLES)]
    decoded = _decoded(spark, tables_dir, requests, attributes=True, dimensions=True)
    return netcdf.readable(decoded).select("url", "version", "attributes", "dimensions", "LONGITUDE", "LATITUDE")


def netcdf_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type, dimension names and shape of every variable of every readable file."""
    decoded = netcdf.readable(_decoded(spark, tables_dir, catalog=True))
    return decoded.select("url", "version", F.inline("variables"))


def catalog_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variables stored with more than one (type, dimension names) combination."""
    catalog = netcdf_catalog(spark, tables_dir)
    combos = catalog.groupBy("variable", "type", "dims").agg(
        F.countDistinct("url", "version").alias("n_files")
    )
    kinds = combos.groupBy("variable").agg(F.count(F.lit(1)).alias("_kinds")).where(F.col("_kinds") > 1)
    return combos.join(kinds, "variable", "left_semi")


def first_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile 0 of LATITUDE and TEMP from every readable file."""
    requests = [VariableRequest("LATITUDE", T.DoubleType()), VariableRequest("TEMP", netcdf.DOUBLES)]
    decoded = netcdf.readable(_decoded(spark, tables_dir, requests, first_profile=True))
    return decoded.select(
        "url", "version", "n_prof", F.col("LATITUDE").alias("latitude"), F.col("TEMP").alias("temp")
    )


def trim_chars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile 0 of the padded text variables as trimmed text."""
    requests = [VariableRequest(name, T.StringType()) for name in TEXT_VARIABLES]
    decoded = netcdf.readable(_decoded(spark, tables_dir, requests, first_profile=True))
    pairs = F.array(*[F.struct(F.lit(n).alias("variable"), F.col(n).alias("raw")) for n in TEXT_VARIABLES])
    return (
        decoded.where(F.col("n_prof") > 0)
        .select("url", "version", F.inline(pairs))
        .where(F.col("raw").isNotNull())
        .select("url", "version", "variable", trim_chars(F.col("raw")).alias("value"))
    )


def widen_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile-0 level values of float-stored PRES, TEMP, PSAL as exact doubles."""
    requests = [VariableRequest(name, netcdf.DOUBLES) for name in LEVEL_VARIABLES]
    decoded = netcdf.readable(_decoded(spark, tables_dir, requests, first_profile=True))
    per_variable = F.array(
        *[
            F.struct(F.lit(n).alias("variable"), F.when(F.col("nc_types")[n] == "float", F.col(n)).alias("values"))
            for n in LEVEL_VARIABLES
        ]
    )
    rows = decoded.select("url", "version", F.inline(per_variable)).where(F.col("values").isNotNull())
    return rows.select("url", "version", "variable", F.posexplode("values").alias("level", "value")).select(
        "url", "version", "variable", F.col("level").cast("int"), "value"
    )


def variable_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LONGITUDE of every readable file as a JSON array text."""
    decoded = netcdf.readable(_decoded(spark, tables_dir, [VariableRequest("LONGITUDE", netcdf.DOUBLES)]))
    return decoded.where(F.col("LONGITUDE").isNotNull()).select(
        "url", "version", F.to_json(F.col("LONGITUDE")).alias("json")
    )


def file_stamp_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File versions whose own DATE_UPDATE differs from the stamp they were published under."""
    decoded = netcdf.readable(_decoded(spark, tables_dir, [VariableRequest("DATE_UPDATE", T.StringType())]))
    own = trim_chars(F.col("DATE_UPDATE"))
    return decoded.where(F.col("DATE_UPDATE").isNotNull() & (own != F.col("version"))).select(
        "url", "version", own.alias("file_update")
    )
