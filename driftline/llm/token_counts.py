"""Token counts of whole texts without making their token ids.

A text's count is the sum over its pre-tokens (words with the space before
them) of their number of pieces. Each task keeps the piece counts of the
distinct pre-tokens it has met, counts a new one once, and adds up by look-up.
Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.pieces import counter
from driftline.session import ship_package


def count_tokens(texts: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) of every row of ``texts`` (``doc_id``, ``text``).

    A null text counts as empty. ``tokenizer_path`` is a byte-level BPE JSON
    file that the workers can read."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(tokenizer_path)
        for batch in batches:
            n = [pieces.count(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    rows = texts.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
