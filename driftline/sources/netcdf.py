"""Decode NetCDF classic files held in a DataFrame, on the executors.

``decode`` maps a table of files (a ``content`` binary column plus any key
columns, such as ``url`` and ``version``) to one row per file with the variables
asked for as nested array columns. It is one ``mapInArrow`` stage: each file is
parsed once where the scan put it (only a table with fewer splits than cores is
first spread round-robin), only the requested variables are read (column
pruning inside the file), variables named in ``check`` are looked up without
reading them, and with ``first_profile=True`` only profile 0 of variables along
``N_PROF`` is kept (slice pushdown), which is what profile loads need.

A file that is empty, cut short, or not in the classic format gives
``error = 'unreadable'`` and nulls. A requested variable the file lacks, or
whose stored type or rank cannot give the requested Spark type, is null; the
``nc_types`` map tells which requested variables exist and how they are stored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.operators.joins import keep_listed
from driftline.session import ship_package
from driftline.sources import cdf

UNREADABLE = "unreadable"
# Files whose values a task holds as Python objects at once.
SLICE_FILES = 64
PROFILE_DIM = "N_PROF"
LEVEL_DIM = "N_LEVELS"

DOUBLES = T.ArrayType(T.DoubleType())
INTS = T.ArrayType(T.IntegerType())
TEXTS = T.ArrayType(T.StringType())
DOUBLE_GRID = T.ArrayType(T.ArrayType(T.DoubleType()))

CATALOG_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("variable", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("dims", T.ArrayType(T.StringType())),
            T.StructField("shape", T.ArrayType(T.IntegerType())),
        ]
    )
)


@dataclass(frozen=True)
class VariableRequest:
    """A variable to read and the Spark type to return it as.

    The nesting depth of ``dtype`` must match the variable's rank after char
    data loses its innermost dimension (and after profile 0 is taken).
    """

    name: str
    dtype: T.DataType


def _leaf_and_depth(dtype: T.DataType) -> tuple[str, int]:
    depth = 0
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
        depth += 1
    if isinstance(dtype, T.StringType):
        return "string", depth
    if isinstance(dtype, T.DoubleType):
        return "double", depth
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return "int", depth
    raise TypeError(f"unsupported variable type {dtype}")


def arrow_type(dtype: T.DataType) -> pa.DataType:
    """The Arrow type Spark expects for ``dtype`` in ``mapInArrow`` output."""
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.DoubleType):
        return pa.float64()
    if isinstance(dtype, T.FloatType):
        return pa.float32()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.BooleanType):
        return pa.bool_()
    if isinstance(dtype, T.BinaryType):
        return pa.binary()
    if isinstance(dtype, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dtype, T.ArrayType):
        return pa.list_(arrow_type(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return pa.map_(arrow_type(dtype.keyType), arrow_type(dtype.valueType))
    if isinstance(dtype, T.StructType):
        return pa.struct([pa.field(f.name, arrow_type(f.dataType), f.nullable) for f in dtype.fields])
    raise TypeError(f"no Arrow mapping for {dtype}")


_INT_TYPES = {"byte", "short", "int"}


def _convert(values: np.ndarray, leaf: str, depth: int, type_name: str):
    """NumPy values of one variable as nested Python lists of the wanted kind."""
    if values.ndim != depth:
        return None
    if leaf == "string":
        if type_name != "char":
            return None
        return values.tolist()
    if type_name == "char":
        return None
    if leaf == "int":
        if type_name not in _INT_TYPES:
            return None
        return values.astype(np.int64).tolist()
    return values.astype(np.float64).tolist()


def _attribute_text(value) -> str:
    if isinstance(value, str):
        return value
    return " ".join(repr(v) for v in np.asarray(value).tolist())


class _Options:
    def __init__(self, requests, first_profile, attributes, dimensions, catalog, passthrough, out_schema, check=()):
        self.requests = [(r.name, *_leaf_and_depth(r.dtype)) for r in requests]
        requested = {r.name for r in requests}
        self.check = [name for name in check if name not in requested]
        self.first_profile = first_profile
        self.attributes = attributes
        self.dimensions = dimensions
        self.catalog = catalog
        self.passthrough = passthrough
        self.out_schema = out_schema


def _decode_one(content: bytes | None, opts: _Options) -> dict:
    out: dict = {"error": UNREADABLE, "n_prof": None, "n_levels": None, "nc_types": None}
    for name, _, _ in opts.requests:
        out[name] = None
    if content is None:
        return out
    try:
        header = cdf.parse_header(content)
        types = []
        for name, leaf, depth in opts.requests:
            var = header.variables.get(name)
            if var is None:
                continue
            types.append((name, var.type_name))
            values = cdf.read_variable(content, header, name)
            if opts.first_profile and var.dims and var.dims[0] == PROFILE_DIM:
                if cdf.variable_shape(header, var)[0] == 0:
                    continue
                if var.type_name == "char" and len(var.dims) == 1:
                    # One character per profile: profile 0's is the first.
                    values = np.array(values.item()[:1], dtype=object)
                else:
                    values = values[0]
            out[name] = _convert(np.asarray(values), leaf, depth, var.type_name)
        for name in opts.check:
            var = header.variables.get(name)
            if var is not None:
                types.append((name, var.type_name))
        out["nc_types"] = types
        out["n_prof"] = header.dim(PROFILE_DIM)
        out["n_levels"] = header.dim(LEVEL_DIM)
        if opts.attributes:
            out["attributes"] = [(k, _attribute_text(v)) for k, v in header.attributes.items()]
        if opts.dimensions:
            out["dimensions"] = [
                (name, header.numrecs if length == 0 else length) for name, length in header.dimensions
            ]
        if opts.catalog:
            out["variables"] = [
                {
                    "variable": v.name,
                    "type": v.type_name,
                    "dims": list(v.dims),
                    "shape": list(cdf.variable_shape(header, v)),
                }
                for v in header.variables.values()
            ]
        out["error"] = None
    except (cdf.NotClassicNetCDF, ValueError, IndexError, struct.error, MemoryError):
        cleared = {"error": UNREADABLE, "n_prof": None, "n_levels": None, "nc_types": None}
        for name, _, _ in opts.requests:
            cleared[name] = None
        return cleared
    return out


def _decode_batches(batches: Iterator[pa.RecordBatch], opts: _Options) -> Iterator[pa.RecordBatch]:
    schema = opts.out_schema
    for batch in (b.slice(at, SLICE_FILES) for b in batches for at in range(0, b.num_rows, SLICE_FILES)):
        rows = [_decode_one(c.as_py(), opts) for c in batch.column("content")]
        arrays = []
        for f in schema:
            if f.name in opts.passthrough:
                arrays.append(batch.column(f.name))
            else:
                arrays.append(pa.array([r.get(f.name) for r in rows], type=f.type))
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def decode(
    files: DataFrame,
    variables: Sequence[VariableRequest] = (),
    *,
    first_profile: bool = False,
    attributes: bool = False,
    dimensions: bool = False,
    catalog: bool = False,
    check: Sequence[str] = (),
) -> DataFrame:
    """Decode the ``content`` of every row; other columns pass through.

    Variables named in ``check`` are not read; only whether they exist and how
    they are stored goes into ``nc_types``."""
    ship_package(files.sparkSession)
    files = spread(files)
    passthrough = [f for f in files.schema.fields if f.name != "content"]
    fields = passthrough + [
        T.StructField("error", T.StringType()),
        T.StructField("n_prof", T.IntegerType()),
        T.StructField("n_levels", T.IntegerType()),
        T.StructField("nc_types", T.MapType(T.StringType(), T.StringType())),
    ]
    # With first_profile, variables along N_PROF lose that dimension and the
    # requested type is the one after slicing.
    fields += [T.StructField(request.name, request.dtype) for request in variables]
    if attributes:
        fields.append(T.StructField("attributes", T.MapType(T.StringType(), T.StringType())))
    if dimensions:
        fields.append(T.StructField("dimensions", T.MapType(T.StringType(), T.IntegerType())))
    if catalog:
        fields.append(T.StructField("variables", CATALOG_TYPE))
    spark_schema = T.StructType(fields)
    out_schema = pa.schema([pa.field(f.name, arrow_type(f.dataType), True) for f in spark_schema.fields])
    opts = _Options(
        variables,
        first_profile,
        attributes,
        dimensions,
        catalog,
        {f.name for f in passthrough},
        out_schema,
        check,
    )

    def run(batches):
        return _decode_batches(batches, opts)

    return files.mapInArrow(run, spark_schema)


def spread(files: DataFrame) -> DataFrame:
    """Give decoding at least one task per core.

    Decoding costs far more per row than reading, so a file table that the
    scan reads in fewer splits than the cluster has cores (one small Parquet
    file, say) is redistributed round-robin. A large table already has many
    splits and keeps them: its bytes are never shuffled for this."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores)
    return files


def file_versions(nc_files: DataFrame) -> DataFrame:
    """``url, version, content`` of the file table."""
    return nc_files.select("url", "version", "content")


def distinct_versions(decoded: DataFrame) -> DataFrame:
    """One decoded row per (url, version). Rows equal in these keys are copies
    of one file, so any one of them stands for it."""
    return decoded.dropDuplicates(["url", "version"])


def decode_versions(
    nc_files: DataFrame,
    variables: Sequence[VariableRequest] = (),
    keys: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Decode each distinct file version of a file table once.

    Stored copies are removed after decoding, on the smaller decoded rows: the
    de-duplication leaves rows hash-partitioned and sorted on (url, version),
    which a join to entries on those keys then reuses. ``keys`` (``url,
    version``) restricts decoding to those versions and a few others (see
    :func:`keep_listed`), where the scan put them."""
    files = nc_files
    if keys is not None:
        files = keep_listed(files, keys, ["url", "version"])
    return distinct_versions(decode(file_versions(files), variables, **options))


def readable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull())


def datasets_from_list(spark, list_path: str, variables: Sequence[VariableRequest] = (), **fetch_options) -> DataFrame:
    """One dataset row per file named in a text file of paths (one per line):
    ``path``, global ``attributes``, ``dimensions`` and the chosen variables
    over all profiles, plus ``error`` for files that are absent or unreadable.

    The list is read with ``spark.read.text``; files are fetched and decoded on
    the executors (see :func:`driftline.sources.fetch.fetch`)."""
    from driftline.sources import fetch

    paths = spark.read.text(list_path).select(F.trim(F.col("value")).alias("path")).where(F.col("path") != "")
    fetched = fetch.fetch(paths, "path", **fetch_options)
    decoded = decode(fetched.withColumnRenamed("error", "fetch_error"), variables, attributes=True, dimensions=True)
    return decoded.withColumn("error", F.coalesce("fetch_error", "error")).drop("fetch_error")
