"""driftline: load and query an archive of ocean-float profiles with Spark.

- ``driftline.sources``: index files, NetCDF classic decoding, fetching files.
- ``driftline.functions``: column helpers for stamps, text and positions.
- ``driftline.operators``: DataFrame operators (conversion, levels, floats,
  batches, reports, models, skew-safe joins and ordering).
- ``driftline.plans``: jobs of ``(spark, tables_dir)`` and the profile store.
- ``driftline.streaming``: change detection and following new snapshots.

Importing the package starts no session and reads no file.
"""
