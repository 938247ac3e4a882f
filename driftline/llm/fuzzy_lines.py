"""Near-duplicate lines by MinHash.

A line's shingles are the ``SHINGLE_CHARS`` characters from each of its
characters on. Each band key is made of the minima of ``BAND_ROWS`` hash
functions: over 99% of the pairs at the threshold share a key, and lines with
little in common hardly ever do. In each key, all lines are compared exactly
with the first one. A key whose lines these links don't connect may hold very
many lines that are only half alike. Its lines are keyed anew by their rarest
shingles: two lines at the threshold always share one of these, and all lines
that do are compared. Of each component of links one line stays.

Spark splits, shuffles and joins the lines; numpy works out the shingles of a
batch of lines at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.components import components
from driftline.llm.words import char_shingles, mix, text_buffer
from driftline.operators.joins import materialize, stored
from driftline.session import ship_package

SHINGLE_CHARS = 8
BANDS, BAND_ROWS = 12, 4
PERCENT = 80
# Lines of a key that are compared with its others in the first round, and their growth by round.
HEADS, MORE_HEADS = 1, 64
# Counters that shingles share to tell rare ones from frequent ones: 2 MB for any number of them.
COUNTERS = 1 << 18
# Candidate lines (8 bytes each) up to which tasks get them all; beyond, the lines are shuffled.
BROADCAST_IDS = 1_000_000
# Bytes of lines worked on at once, which fit a core's cache, and the most lines: their
# number takes 16 bits beside a shingle's 48.
SLICE_BYTES, SLICE_LINES = 1 << 17, 1 << 16
# Pairs that one task compares.
TASK_PAIRS = 4_000

_MULTIPLIERS = np.random.default_rng(7_919).integers(0, 2**31, (BANDS, BAND_ROWS), np.uint32) * np.uint32(2) + np.uint32(1)


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line"))


def _slices(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last + 1 of consecutive rows that are worked on at once, given
    the n + 1 offsets of their bytes."""
    first = 0
    while first < len(ends) - 1:
        last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1
        last = min(max(first + 1, last), first + SLICE_LINES)
        yield first, last
        first = last


def _shingles(data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    part = offsets[first : last + 1]
    return char_shingles(data[part[0] : part[-1]], part - part[0], SHINGLE_CHARS)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id`` and ``keys`` of the different lines of each batch; none is empty."""
    for batch in batches:
        ids, chosen = np.unique(batch.column(0).to_numpy(), return_index=True)
        data, offsets = text_buffer(batch.column(1).take(pa.array(chosen)))
        keys = np.empty((len(ids), BANDS), np.uint64)
        for first, last in _slices(offsets):
            hashes, bounds = _shingles(data, offsets, first, last)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for band, multipliers in enumerate(_MULTIPLIERS):
                key = np.full(last - first, band, np.uint64)
                for m in multipliers:
                    key = mix(key + np.minimum.reduceat(short * m, bounds[:-1]))
                keys[first:last, band] = key
        listed = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, np.int32), keys.ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(ids), listed], ["id", "keys"])


def _shared(keyed: DataFrame) -> DataFrame:
    """The distinct rows whose ``key`` another ``id`` has too."""
    same = Window.partitionBy("key")
    keyed = keyed.withColumns({"first": F.min("id").over(same), "last": F.max("id").over(same)})
    return keyed.where("first != last").drop("first", "last").distinct()


def _candidates(lines: DataFrame) -> DataFrame:
    """``key`` and ``id`` of the lines that share a band key with another. Their
    ``size`` and ``rest`` are 0, which rules out no pair."""
    keyed = lines.select("id", "line").mapInArrow(_band_keys, "id long, keys array<long>")
    keyed = _shared(keyed.select("id", F.explode("keys").alias("key")))
    return keyed.withColumns({"size": F.lit(0), "rest": F.lit(0)})


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _sets(data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> np.ndarray:
    """The different shingles of some lines in order: a line's number, from 0, in
    the upper 16 bits and 48 bits of the shingle's hash."""
    hashes, bounds = _shingles(data, offsets, first, last)
    line = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(bounds))
    return _distinct(line << np.uint64(48) | hashes >> np.uint64(16))


def _counters(sets: np.ndarray) -> np.ndarray:
    return (sets & np.uint64(COUNTERS - 1)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        data, offsets = text_buffer(batch.column(0))
        for first, last in _slices(offsets):
            counts += np.bincount(_counters(_sets(data, offsets, first, last)), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _rare_candidates(texts: DataFrame) -> DataFrame:
    """``key`` and ``id`` of the lines that share one of their rarest shingles, with
    the lines' number of shingles (``size``) and how many of these are at least as
    frequent as the key's (``rest``).

    Lines at the threshold have at least PERCENT of either's shingles in common.
    So in any one order of all shingles, the first of those in common is among
    the first 100 - PERCENT percent, and one more, of both lines."""
    counted = texts.select("line").mapInArrow(_count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = text_buffer(batch.column(1))
            for first, last in _slices(offsets):
                sets = _sets(data, offsets, first, last)
                line = (sets >> np.uint64(48)).astype(np.int64)
                sizes = np.bincount(line, minlength=last - first)
                order = np.lexsort((sets, shared.value[_counters(sets)], line))
                rank = np.arange(len(sets)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                size = np.repeat(sizes, sizes)
                early = rank <= size - -(-PERCENT * size // 100)
                chosen = order[early]
                keys = (sets[chosen] & np.uint64((1 << 48) - 1)).view(np.int64)
                columns = [keys, ids[first:last][line[chosen]], size[early].astype(np.int32), (size - rank)[early].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id", "size", "rest"])

    return _shared(texts.select("id", "line").mapInArrow(rarest, "key long, id long, size int, rest int"))


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (``a``, ``b``, ``line_a``, ``line_b``) whose lines are similar."""
    for batch in batches:
        texts = [text_buffer(batch.column(c)) for c in (2, 3)]
        linked = np.zeros(len(batch), bool)
        for first, last in _slices(texts[0][1] + texts[1][1]):
            sets = [_sets(data, offsets, first, last) for data, offsets in texts]
            sets.append(np.intersect1d(*sets, assume_unique=True))
            a, b, both = (np.bincount((s >> np.uint64(48)).astype(np.int64), minlength=last - first) for s in sets)
            linked[first:last] = 100 * both >= PERCENT * (a + b - both)
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _unfinished(open_lines: DataFrame) -> DataFrame:
    """The lines of the keys whose lines have several labels, but for those whose
    ``rest`` is too small even for the key's shortest line."""
    same = Window.partitionBy("key")
    ends = {"first": F.min("label").over(same), "last": F.max("label").over(same), "least": F.min("size").over(same)}
    enough = (100 + PERCENT) * F.col("rest") >= PERCENT * (F.col("size") + F.col("least"))
    return open_lines.withColumns(ends).where("first != last").where(enough).drop(*ends)


def _with_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    return lines.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def line_components(lines: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the lines (``id``, ``line``) that link with
    another.

    In each round, some lines of every key are compared with all lines of the
    key that aren't in their component, and then leave the key. It ends when
    the lines left in each key are in one component. Keys are those of bands in
    the first round and rare shingles from then on."""
    ship_package(lines.sparkSession)
    open_lines = materialize(_candidates(lines).withColumn("label", F.col("id")))
    ids = materialize(open_lines.select("id").distinct())
    found = ids.select(F.col("id").alias("node"), F.col("id").alias("component")).where("false")
    texts = stored(_with_ids(lines, ids).dropDuplicates(["id"]), "lines")
    left, right = (texts.select(F.col("id").alias(c), F.col("line").alias(f"line_{c}")) for c in "ab")
    heads = HEADS
    while True:
        sizes = open_lines.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
        largest = sizes.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count(F.lit(1)).alias("labels"))
        others = open_lines.join(largest.where("labels > 1"), "key").where("label != largest")
        rank = F.row_number().over(Window.partitionBy("key").orderBy("id"))
        chosen = others.withColumn("rank", rank).where(F.col("rank") <= heads)
        chosen = materialize(chosen.select("key", *(F.col(c).alias(f"head_{c}") for c in ("id", "label", "size", "rest"))))
        if chosen.isEmpty():
            return found
        # A pair's rarest common shingle leaves enough of both lines for what they must share.
        enough = (100 + PERCENT) * F.least("rest", "head_rest") >= PERCENT * (F.col("size") + F.col("head_size"))
        pairs = open_lines.join(chosen, "key").where(F.col("label") != F.col("head_label")).where(enough)
        pairs = pairs.select(F.least("id", "head_id").alias("a"), F.greatest("id", "head_id").alias("b")).distinct()
        # Pairs are small but take long, so they are dealt by number, not by size.
        pairs = materialize(pairs)
        pairs = pairs.repartition(1 + pairs.count() // TASK_PAIRS, "a", "b")
        links = pairs.join(left, "a").join(right, "b").select("a", "b", "line_a", "line_b").mapInArrow(_alike, "a long, b long")
        found = materialize(components(found.union(links)))
        done = chosen.select("key", F.col("head_id").alias("id"))
        labels = found.withColumnRenamed("node", "id")

        def labelled(keyed: DataFrame) -> DataFrame:
            label = F.coalesce("component", "id").alias("label")
            return _unfinished(keyed.join(labels, "id", "left").select("key", "id", "size", "rest", label))

        open_lines = labelled(open_lines.drop("label").join(done, ["key", "id"], "left_anti"))
        if heads == HEADS:
            left_over = materialize(open_lines.select("id").distinct())
            open_lines = labelled(_rare_candidates(_with_ids(texts, left_over)))
        open_lines = stored(open_lines, "open_lines")
        heads *= MORE_HEADS


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (``doc_id``, ``text``) that repeat another closely.

    Returns ``doc_id``, ``line_no`` (from 0), ``kept_doc_id``, ``kept_line_no``
    (the component's first line, which stays) and ``n_alike``. Null texts and
    blank lines have none. Rows repeated with one ``doc_id`` count as one."""
    lines = _lines(docs)
    found = line_components(lines.select("id", "line")).withColumnRenamed("node", "id")
    placed = lines.select("doc_id", "line_no", "id").distinct().join(found, "id", "left")
    placed = materialize(placed.select("doc_id", "line_no", F.coalesce("component", "id").alias("component")))
    firsts = placed.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n_alike"))
    repeated = placed.join(firsts.where("n_alike > 1"), "component").where(F.struct("doc_id", "line_no") != F.col("first"))
    return repeated.select(
        "doc_id", "line_no", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.line_no").alias("kept_line_no"), "n_alike"
    )
