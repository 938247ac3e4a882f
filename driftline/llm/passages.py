"""Passages that repeat across documents, wherever they stand in them.

Texts are cut into paragraphs by their words alone: a paragraph starts where the
hash of three words is the smallest around. So a passage is cut alike in every
text that has it, whatever stands before it and however its lines are broken, and
one of 50 words holds several whole paragraphs. Paragraphs of nearly equal words
share a MinHash key; those that do are compared exactly, and links make
components. The document with a component's first paragraph keeps it. In all
others, neighbouring paragraphs that repeat one document make a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.llm.shingle_join import SHINGLE_WORDS, shingle_components
from driftline.llm.words import CHUNK_BYTES, mix, shingle_hashes, text_buffer, word_hashes
from driftline.operators.joins import free_name, materialize, stored
from driftline.session import ship_package

# Words of the shortest passage that counts.
MIN_WORDS = 20
# Words on either side among which a paragraph's start has the smallest hash, and its most words.
REACH, MOST_WORDS = 5, 64
# Keys of one hash function each: 99% of the paragraphs at the threshold share one.
KEYS = 3
# Places of shared keys in the bitmap that tasks get: 32 MB up to 2 GB of text, and at most 128 MB.
PLACES, MOST_PLACES = 1 << 28, 1 << 30
# MinHash bands of the exact comparison: 99.8% of the pairs at the threshold share one.
BANDS, BAND_ROWS = 12, 4

_RANDOM = np.random.default_rng(104_729)
_MULTIPLIERS = _RANDOM.integers(0, 2**31, KEYS, np.uint32) * np.uint32(2) + np.uint32(1)
_SALTS = _RANDOM.integers(0, 2**63, KEYS, np.uint64)
_NO_SHINGLE = np.uint32(2**32 - 1)


def paragraph_starts(words: np.ndarray) -> np.ndarray:
    """Where the paragraphs of a text start, given its words' hashes."""
    around = np.full(len(words) + 2 * REACH, 2**64 - 1, np.uint64)
    own = shingle_hashes(words, 3)
    around[REACH : REACH + len(own)] = own
    here = around[REACH : REACH + len(words)]
    smallest = here < 2**64 - 1
    for k in range(1, REACH + 1):
        smallest &= (here < around[REACH - k : REACH - k + len(words)]) & (here <= around[REACH + k : REACH + k + len(words)])
    starts = np.union1d([0], np.flatnonzero(smallest))
    gaps = np.diff(starts, append=len(words))
    if gaps.max() > MOST_WORDS:
        starts = np.concatenate([np.arange(a, a + n, MOST_WORDS) for a, n in zip(starts, gaps)])
    return starts


def _paragraphs(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of words, identifier and keys of a text's paragraphs."""
    starts = paragraph_starts(words)
    sizes = np.diff(starts, append=len(words))
    places = np.arange(len(words)) - np.repeat(starts, sizes)
    ids = mix(np.add.reduceat(mix(words + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts))
    short = np.full(len(words), 0, np.uint32)
    shingles = shingle_hashes(words, SHINGLE_WORDS)
    short[: len(shingles)] = shingles >> np.uint64(32)
    whole = places + SHINGLE_WORDS <= np.repeat(sizes, sizes)
    keys = np.empty((len(starts), KEYS), np.uint64)
    for k in range(KEYS):
        least = np.minimum.reduceat(np.where(whole, short * _MULTIPLIERS[k], _NO_SHINGLE), starts)
        # Paragraphs shorter than a shingle only equal themselves.
        keys[:, k] = np.where(sizes >= SHINGLE_WORDS, mix(least.astype(np.uint64) + _SALTS[k]), ids)
    return starts, sizes, ids.view(np.int64), keys.view(np.int64)


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The number and word hashes of every row with words."""
    data, offsets = text_buffer(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        part = offsets[first : last + 1]
        words, bounds = word_hashes(data[part[0] : part[-1]], part - part[0], True)
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), first):
            if b > a:
                yield row, words[a:b]
        first = last


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every paragraph's keys, each with a hash of the paragraph and its document."""
    for batch in batches:
        docs = np.asarray(batch.column(0)).astype(np.uint64)
        keys, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for row, words in _texts(batch.column(1)):
            _, _, ids, found = _paragraphs(words)
            keys.append(found.ravel())
            owners.append(np.repeat((mix(ids.view(np.uint64) + mix(docs[row : row + 1])) >> np.uint64(33)).astype(np.int32), KEYS))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))], ["key", "owner"])


def places_for(size: int) -> int:
    """Places in the bitmap for ``size`` bytes of text. With too few of them, most
    paragraphs would share a place with some key and become candidates."""
    return min(max(PLACES, 1 << max(size - 1, 0).bit_length() - 3 if size > 8 else 0), MOST_PLACES)


def _shared_keys(docs: DataFrame) -> np.ndarray:
    """A bitmap of the keys that different paragraphs have, or one in different
    documents. Two keys may have one place, which only makes more candidates."""
    places = places_for(docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0)
    keyed = docs.mapInArrow(_keys, "key long, owner int").groupBy("key").agg(F.min("owner").alias("a"), F.max("owner").alias("b"))
    place = F.col("key").bitwiseAND(F.lit(places - 1)) + 1
    bits = keyed.where("a != b").select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    bitmap = np.zeros(places // 8, np.uint8)
    for bucket, part in materialize(bits.groupBy("bucket").agg(F.bitmap_construct_agg("bit"))).toLocalIterator():
        bitmap[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bitmap


def _candidates(docs: DataFrame) -> DataFrame:
    """The paragraphs that share a key: ``doc_id``, ``first_word``, ``n_words``,
    ``id`` (equal for equal words) and ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(_shared_keys(docs))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            rows = []
            for row, words in _texts(batch.column(1)):
                starts, sizes, ids, keys = _paragraphs(words)
                at = keys & (8 * len(bitmap) - 1)
                chosen = np.flatnonzero((bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).any(axis=1)).tolist()
                if chosen:
                    doc, text = batch.column(0)[row].as_py(), batch.column(1)[row].as_py().encode().split()
                    rows += [(doc, a, n, i, b" ".join(text[a : a + n]).decode()) for a, n, i in zip(*(x[chosen].tolist() for x in (starts, sizes, ids)))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string()]
            names = ["doc_id", "first_word", "n_words", "id", "text"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.mapInArrow(pick, "doc_id long, first_word int, n_words int, id long, text string")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages of ``docs`` (``doc_id``, ``text``) that repeat another document's.

    Returns ``doc_id``, ``first_word`` (from 0), ``n_words``, ``kept_doc_id`` and
    ``kept_first_word`` (where the passage stays). Passages begin and end with
    paragraphs, so a few equal words around them aren't part of them. Upper and
    lower case are alike. Null, empty and shorter texts have no passages, texts may
    have any length, and rows repeated with one ``doc_id`` count as one document."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = stored(_candidates(docs), "paragraphs")
    similar = shingle_components(found.select("id", "text").dropDuplicates(["id"]), BANDS, BAND_ROWS)
    similar = materialize(similar.where("id != component").select("id", "component"))
    placed = found.drop("text").join(similar, "id", "left").withColumn("component", F.coalesce("component", "id")).drop("id")
    firsts = placed.groupBy("component").agg(F.min(F.struct("doc_id", "first_word")).alias("kept"), F.max("doc_id").alias("last"))
    repeated = placed.join(firsts.where("kept.doc_id != last").drop("last"), "component").where("doc_id != kept.doc_id").distinct()
    # Neighbours that repeat the same document have one number of breaks before them.
    order = Window.partitionBy("doc_id").orderBy("first_word")
    follows = (F.lag(F.col("first_word") + F.col("n_words")).over(order) == F.col("first_word")) & (
        F.lag("kept.doc_id").over(order) == F.col("kept.doc_id")
    )
    broken = repeated.withColumn("broken", F.when(follows, 0).otherwise(1))
    runs = broken.withColumn("run", F.sum("broken").over(order)).groupBy("doc_id", "run").agg(
        F.min("first_word").alias("first_word"), F.sum("n_words").cast("int").alias("n_words"), F.min("kept").alias("kept")
    )
    return runs.where(F.col("n_words") >= min_words).select(
        "doc_id", "first_word", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.first_word").alias("kept_first_word")
    )


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the words in ``gone`` (first and number), nor the white
    space after them."""

    def cut(text: str | None, spans: np.ndarray | None) -> str | None:
        if text is None or spans is None:
            return text
        starts = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)] + [len(text)]
        at, out = 0, []
        for span in sorted((s["first_word"], s["n_words"]) for s in spans):
            out.append(text[at : starts[span[0]]])
            at = starts[sum(span)]
        return "".join(out) + text[at:]

    return pd.Series([cut(t, g) for t, g in zip(text, gone)])


def remove_passages(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` without the passages listed in ``repeats``; every row stays,
    though its text may become empty."""
    name, key = free_name(docs, "gone"), free_name(docs, "of")
    gone = repeats.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set(F.struct("first_word", "n_words")).alias(name))
    joined = docs.join(gone, docs["doc_id"] == gone[key], "left")
    return joined.withColumn("text", _without("text", name)).select(docs.columns)
