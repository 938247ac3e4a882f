"""Follow weekly index snapshots as they land in a folder.

Each snapshot is a new file. A file stream reads each one whole (one row per
file, with its path from the file metadata), splits it into numbered lines,
and ``foreachBatch`` loads the batch's snapshots exactly as weekly loads in path
order do: every entry converts whatever its stamp, the
rows go to a store partition named after the snapshot, the stream and its batch
(so a replayed batch replaces, never duplicates), and the cursor only advances. The stream's
checkpoint records which files are done, so a restart loads only new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.plans import loads
from driftline.sources import index

# Snapshots that are loaded at once when several are there.
FILES_PER_BATCH = 100


def snapshot_files(spark: SparkSession, pattern: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of ``index_path, value``: each new snapshot file as one text."""
    stream = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(pattern)
    )
    return stream.select(F.col("_metadata.file_path").alias("index_path"), "value")


def _lines(files: DataFrame) -> DataFrame:
    without_final_break = files.withColumn("value", F.regexp_replace("value", r"\r?\n\z", ""))
    return index.lines_from_text(without_final_break)


def follow(
    spark: SparkSession,
    pattern: str,
    nc_files: DataFrame,
    store: loads.Store,
    checkpoint: str,
    decoded: DataFrame | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: dict | None = None,
    skip_loaded: bool = False,
) -> None:
    """Load every snapshot file matching ``pattern`` not loaded before.

    With ``skip_loaded`` an entry whose (path, stamp) is already in the store
    is not appended again (the store then keeps ``path`` with each row).

    ``decoded`` is a staged decoded file table to reuse (as a backfill leaves
    behind); without it each snapshot decodes only its own file versions.
    ``trigger`` is passed to ``DataStreamWriter.trigger``: by default the
    stream processes what is there and stops (``availableNow``); a deployment
    that watches for new snapshots passes ``{"processingTime": "1 day"}`` and
    keeps the query running."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines = _lines(batch).persist()
        try:
            names = [r["index_path"] for r in lines.select("index_path").distinct().orderBy("index_path").collect()]
            loads.weekly_load(
                spark, lines, nc_files, store, names, decoded=decoded, skip_loaded=skip_loaded, load_id=f"{checkpoint} {batch_id}"
            )
        finally:
            lines.unpersist()

    query = (
        snapshot_files(spark, pattern, files_per_batch)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if trigger is None:
        query.awaitTermination()


def backfill_then_follow(
    spark: SparkSession,
    global_lines: DataFrame,
    pattern: str,
    nc_files: DataFrame,
    store: loads.Store,
    checkpoint: str,
) -> None:
    """Finish the backfill of the global index, then follow new snapshots."""
    loads.backfill(spark, global_lines, nc_files, store)
    follow(spark, pattern, nc_files, store, checkpoint)


def institution_counts(spark: SparkSession, pattern: str, output: str, checkpoint: str) -> None:
    """Running count of snapshot rows per institution, kept as streaming
    aggregation state and rewritten in full after each batch."""
    counts = (
        index.scan(_lines(snapshot_files(spark, pattern)))
        .groupBy("institution")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
