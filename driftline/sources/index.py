"""Index files of the archive as DataFrames.

An index file has ``# key : value`` comment lines, a column line
``file,date,...,date_update`` and one CSV row per listed profile file. The input
here is a table of lines (``index_path, line_no, line``), the form in which a
line-based reader (``spark.read.text`` plus the file name and a line number)
hands them over. All work is per line or per-file aggregation, so the largest
index file is split over as many tasks as its lines fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.stamps import is_stamp
from driftline.functions.text import empty_to_null, rstrip_ws, strip_ws
from driftline.operators.joins import join_small

# Column names of an index file, in order.
INDEX_COLUMNS = (
    "file",
    "date",
    "latitude",
    "longitude",
    "ocean",
    "profiler_type",
    "institution",
    "date_update",
)
ROOT_KEY = "FTP root number 1"
UPDATED_KEY = "Date of update"
WEEKLY_MARKER = "/weekly/"


def _is_comment(line):
    return line.startswith("#")


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with trailing white space removed: ``index_path, line_no, text``.

    Comment lines (``#``) and the column line (``file,``) are dropped; every
    other line is kept, the first data line included.
    """
    text = rstrip_ws(F.col("line"))
    return (
        lines.where(~_is_comment(F.col("line")) & ~F.col("line").startswith("file,"))
        .select("index_path", "line_no", text.alias("text"))
    )


def split_fields(text) -> object:
    """All comma-separated fields of a line, trailing empty ones included."""
    return F.split(text, ",", -1)


def scan(lines: DataFrame) -> DataFrame:
    """One row per data line, with the eight named string columns.

    Empty or missing fields are null, extra fields are ignored and values keep
    their text as stored (apart from the line's trailing white space).
    """
    fields = split_fields(F.col("text"))
    named = [empty_to_null(F.get(fields, i)).alias(name) for i, name in enumerate(INDEX_COLUMNS)]
    return data_lines(lines).select("index_path", "line_no", *named)


def header(lines: DataFrame) -> DataFrame:
    """One row per index file: ``index_path, header_lines, root, updated``.

    ``header_lines`` counts the leading comment lines plus the column line;
    ``root`` and ``updated`` are the values of the ``FTP root number 1`` and
    ``Date of update`` comment lines (first occurrence), trimmed.
    """
    comment = _is_comment(F.col("line"))
    parsed = F.regexp_extract(F.col("line"), r"(?s)^#([^:]*):(.*)$", 0) != ""
    key = F.when(comment & parsed, strip_ws(F.regexp_extract(F.col("line"), r"(?s)^#([^:]*):(.*)$", 1)))
    value = strip_ws(F.regexp_extract(F.col("line"), r"(?s)^#([^:]*):(.*)$", 2))
    first_data = F.min(F.when(~comment, F.col("line_no")))
    return lines.groupBy("index_path").agg(
        F.coalesce(first_data, F.max("line_no") + 1).cast("int").alias("header_lines"),
        F.min_by(value, F.when(key == ROOT_KEY, F.col("line_no"))).alias("root"),
        F.min_by(value, F.when(key == UPDATED_KEY, F.col("line_no"))).alias("updated"),
    )


def entries_with_checks(lines: DataFrame) -> DataFrame:
    """Every data line as an entry, with what later checks need.

    Columns: ``index_path, line_no, text, path, date_update, n_fields,
    has_root, reason``. ``path`` is the root plus ``/`` plus the first field;
    ``date_update`` the eighth field trimmed (null for a short line);
    ``reason`` is the first failing check — ``short_row``, ``bad_stamp``,
    ``no_root`` — or null for a loadable entry.
    """
    fields = split_fields(F.col("text"))
    n_fields = F.size(fields)
    roots = header(lines).select("index_path", "root")
    data = data_lines(lines).select(
        "index_path",
        "line_no",
        "text",
        F.get(fields, 0).alias("_first"),
        F.when(n_fields >= 8, strip_ws(F.get(fields, 7))).alias("date_update"),
        n_fields.alias("n_fields"),
    )
    joined = join_small(data, roots, ["index_path"], "left", salt_source=F.col("line_no"))
    reason = (
        F.when(F.col("n_fields") < 8, F.lit("short_row"))
        .when(~is_stamp(F.col("date_update")), F.lit("bad_stamp"))
        .when(F.col("root").isNull(), F.lit("no_root"))
    )
    return joined.select(
        "index_path",
        "line_no",
        "text",
        F.concat(F.col("root"), F.lit("/"), F.col("_first")).alias("path"),
        "date_update",
        "n_fields",
        F.col("root").isNotNull().alias("has_root"),
        reason.alias("reason"),
    )


def entries(lines: DataFrame) -> DataFrame:
    """``index_path, line_no, path, date_update`` for every data line."""
    return entries_with_checks(lines).select("index_path", "line_no", "path", "date_update")


def loadable_entries(lines: DataFrame) -> DataFrame:
    """Entries with a valid stamp and a path: the ones a load may convert."""
    return (
        entries_with_checks(lines)
        .where(F.col("reason").isNull())
        .select("index_path", "line_no", "path", "date_update")
    )


def rejects(lines: DataFrame) -> DataFrame:
    """Data lines that cannot become loadable entries, with the first reason."""
    return (
        entries_with_checks(lines)
        .where(F.col("reason").isNotNull())
        .select("index_path", "line_no", F.col("text").alias("line"), "reason")
    )


def is_weekly(index_path) -> object:
    return index_path.contains(WEEKLY_MARKER)


def whole_text(lines: DataFrame) -> DataFrame:
    """Each index file as one text value, lines joined by a line feed in order.

    This is what a whole-file reader returns, so the text of a file is one row
    and one task holds it; the line-based functions above are the ones that
    scale with the size of an index.
    """
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return lines.groupBy("index_path").agg(
        F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("text"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
    )


def read_index_files(spark, path: str) -> DataFrame:
    """Index files on storage as the table of numbered lines.

    Each file is read whole, which keeps exact line numbers; this suits weekly
    snapshots and other files of moderate size. For a very large global index,
    :func:`read_index_csv` splits the file across tasks instead."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("index_path"), F.regexp_replace("value", r"\r?\n\z", "").alias("value")
    )
    return lines_from_text(files)


def read_index_csv(spark, path: str) -> DataFrame:
    """Index files read as CSV in splits: comment lines skipped, the column
    line as header, all eight columns as strings, plus the file's path."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(name, T.StringType()) for name in INDEX_COLUMNS])
    return (
        spark.read.schema(schema)
        .option("comment", "#")
        .option("header", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
        .select(F.col("_metadata.file_path").alias("index_path"), *INDEX_COLUMNS)
    )


def lines_from_text(files: DataFrame, path_col: str = "index_path", text_col: str = "value") -> DataFrame:
    """Split whole index files (one row per file) back into numbered lines."""
    exploded = files.select(
        F.col(path_col).alias("index_path"),
        F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("pos", "line"),
    )
    return exploded.select("index_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
