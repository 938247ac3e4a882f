"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, up to a limit of repeats of
its own words; what a full source can't take goes to the others by weight. All
documents of a source then have the same expected number of copies. From the
largest document down, the expected copies are summed up from a random offset,
and a document is emitted once for each whole number that its step crosses. Of a
few random offsets, each source takes the one that brings it nearest its target;
any of them would miss it by about one document's size at most.

Sources are ranked and documents numbered through range partitions, so neither
a source with most documents nor a long list of sources meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.joins import free_name, materialize
from driftline.operators.ordering import positions

WORD_GAPS = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Random offsets that a source tries, as fractions of so many steps.
TRIES = 16
_STEPS = 1 << 20


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    parts = F.size(F.split(F.coalesce(text, F.lit("")), WORD_GAPS))
    edges = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0) + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    blank = F.coalesce(text, F.lit("")).rlike(r"^[\x20\x09-\x0D]*\z")
    return F.when(blank, 0).otherwise(parts - edges).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of every source.

    ``sizes`` has ``source`` and ``size`` per document. Sources in code point
    order, null last, take the weights in turn. The targets add up to all
    words."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("missing", F.col("source").isNull())
    ranked = positions(totals, ["missing", "source"], "rank")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = materialize(ranked.select("source", "source_size", weight.alias("weight")))
    # Words per unit of weight: rises as sources reach their limit, until no other does.
    limit = max_repeats * F.col("source_size")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    full, level = -1, 0.0
    while True:
        is_full = limit <= F.col("weight") * level
        n, taken, open_weight = ranked.agg(
            F.count_if(is_full), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if n == full or not open_weight:
            break
        full, level = n, (total - (taken or 0)) / open_weight
    return ranked.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * level).alias("target"))


def copies(docs: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``, one row per input row. The same input and seed give the same
    mix. Texts without words have size 0; a null source is a source; an empty
    table gives an empty mix."""
    sizes = materialize(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")))
    targets = materialize(source_targets(sizes, weights, max_repeats))
    ordered = sizes.select("*", F.col("source").isNull().alias("missing"), (-F.col("size")).alias("smaller"))
    numbered = positions(ordered, ["missing", "source", "smaller", "doc_id"], "at").drop("missing", "smaller")
    firsts = numbered.groupBy("source").agg(F.min("at").alias("first"))
    per_source = firsts.join(targets, firsts["source"].eqNullSafe(targets["source"])).select(
        firsts["source"].alias("_source"), "first", "source_size", "target"
    )
    placed = numbered.join(per_source, numbered["source"].eqNullSafe(per_source["_source"])).drop("_source")
    placed = materialize(placed.withColumn("at", F.col("at") - F.col("first")).drop("first"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def taken(offset: Column) -> Column:
        crossed = F.floor(offset + (F.col("at") + 1) * rate) - F.floor(offset + F.col("at") * rate)
        return F.least(crossed, F.lit(max_repeats))

    offsets = [
        (F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.coalesce("source", F.lit(""))), F.lit(_STEPS)) + 0.5) / _STEPS
        for k in range(TRIES)
    ]
    misses = [F.abs(F.sum(F.col("size") * taken(o)) - F.first("target")).alias(f"miss{k}") for k, o in enumerate(offsets)]
    missed = placed.groupBy("source").agg(*misses)
    best = F.least(*(F.struct(F.col(f"miss{k}").alias("miss"), o.alias("offset")) for k, o in enumerate(offsets)))
    chosen = missed.select(F.col("source").alias("_source"), best["offset"].alias("offset"))
    return placed.join(chosen, placed["source"].eqNullSafe(chosen["_source"])).select(
        "doc_id", "source", "size", "source_size", "target", taken(F.col("offset")).alias("copies")
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as the mix takes it,
    with its columns unchanged. ``doc_id`` must be a key."""
    key, times, copy = (free_name(docs, name) for name in ("of", "times", "copy"))
    taken = copies(docs, seed).where("copies > 0").select(F.col("doc_id").alias(key), F.col("copies").cast("int").alias(times))
    joined = docs.join(taken, docs["doc_id"] == taken[key])
    return joined.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns)
