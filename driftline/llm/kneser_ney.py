"""A quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney bigram model over a bounded
vocabulary. All other words are one unknown word, whose probability each of them
gets an equal part of. The counts come from all trusted documents. What the vocabulary bounds (a row per word) goes to every
task: how much each word's contexts discount, and how likely it is after an
unknown one. The bigram counts have no such bound. Each task scores its texts as
if no bigram had been seen, but for the most frequent ones, which it knows, and
sends the others' keys to their shard. There they meet the shard's counts, and
what seen bigrams gain goes back to the documents as sums.

A document is rejected when its perplexity exceeds what nearly all trusted
documents of its language reach. The model was trained on these, so each of them
is measured with its own bigrams taken out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.words import text_buffer
from driftline.operators.joins import materialize, stored
from driftline.session import ship_package

# Words that the model tells apart; ids 0 and 1 are the text's start and unknown words.
VOCABULARY = 2**16 - 2
START, UNKNOWN = 0, 1
# Trusted documents (8 bytes each) up to which tasks get all their ids; beyond, the texts are shuffled.
BROADCAST_IDS = 5_000_000
# Bigrams whose counts every task has; they cover most words of running text.
FREQUENT = 100_000
# Bytes of texts worked on at once, and words scored at once; both bound the work arrays.
PIECE_BYTES, SLICE = 1 << 22, 1 << 18
# Bytes of text for each shard of the counts.
SHARD_BYTES = 32 * 1024 * 1024
# A text's mean is taken as if it had so many more words of its language's average.
PRIOR_WORDS = 20
QUANTILE = 0.995


class Model(NamedTuple):
    """What every task knows of the model; arrays are indexed by word id or key."""

    ids: dict[bytes, int]
    backoff: np.ndarray  # probability left over for unseen words, by context
    totals: np.ndarray  # occurrences by context
    unigram: np.ndarray
    discounts: np.ndarray  # for bigrams seen 0, 1, 2 and more times
    unknown: float  # log of the part that one unknown word has of them all
    keys: np.ndarray  # frequent bigrams, sorted
    counts: np.ndarray


def _bigrams(ids: dict[bytes, int], text: bytes) -> np.ndarray:
    """Keys (context id * 2**16 + word id) of a text's words, in order."""
    get = ids.get
    words = np.array([START, *[get(w, UNKNOWN) for w in text.split()]], np.uint32)
    return (words[:-1] << np.uint32(16)) | words[1:]


def _pieces(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of consecutive rows, and the number of the first."""
    data, offsets = text_buffer(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        ends = offsets[first : last + 1].tolist()
        yield first, [data[a:b].tobytes() for a, b in zip(ends, ends[1:])]
        first = last


def _repeats(doc: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each bigram's document has it; ``doc`` is in order. Works on
    about ``SLICE`` bigrams of whole documents at once, as sorting takes many times their size."""
    repeats, first = np.empty(len(keys), np.int32), 0
    while first < len(keys):
        last = int(np.searchsorted(doc, doc[min(first + SLICE, len(keys)) - 1], "right"))
        _, at, n = np.unique(doc[first:last].astype(np.int64) << 32 | keys[first:last], return_inverse=True, return_counts=True)
        repeats[first:last] = n[at]
        first = last
    return repeats


def _discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for 0, 1, 2 and at least 3 occurrences."""
    n1, n2, n3, n4 = (counts_of_counts.get(k, 0) or 1 for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1))])


def _counts_of_counts(table: DataFrame, column: str) -> dict[int, int]:
    return {r[0]: r[1] for r in table.where(F.col(column) <= 4).groupBy(column).count().collect()}


def train(trusted: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the texts in ``trusted`` (column ``text``), and all bigram
    counts (``key``, ``n``)."""
    ship_package(trusted.sparkSession)
    words = trusted.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    top = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").limit(VOCABULARY)
    distinct = words.agg(F.approx_count_distinct("word")).first()[0]
    ids = {r[0].encode(): i for i, r in enumerate(top.select("word").collect(), UNKNOWN + 1)}
    shared = trusted.sparkSession.sparkContext.broadcast(ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in (piece for batch in batches for piece in _pieces(batch.column(0))):
            keys = [_bigrams(shared.value, t) for t in texts]
            found, n = np.unique(np.concatenate([*keys, np.zeros(0, np.uint32)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    bigrams = trusted.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    bigrams = stored(bigrams, "bigrams")
    discounts = _discounts(_counts_of_counts(bigrams, "n"))
    size = len(ids) + UNKNOWN + 1
    # Bounded by the vocabulary: one row per context and one per word.
    context = F.shiftright("key", 16).cast("int").alias("id")
    seen = [F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), F.count_if(F.col("n") >= 3)]
    rows = bigrams.groupBy(context).agg(F.sum("n"), *seen).collect()
    totals, backoff = np.zeros(size), np.ones(size)
    for i, total, *kinds in rows:
        totals[i], backoff[i] = total, np.dot(discounts[1:], kinds) / total
    word = F.col("key").bitwiseAND(F.lit(0xFFFF)).cast("int").alias("id")
    before = materialize(bigrams.groupBy(word).agg(F.count(F.lit(1)).alias("contexts")))
    lower = _discounts(_counts_of_counts(before, "contexts"))
    contexts = np.zeros(size, np.int64)
    for i, n in before.collect():
        contexts[i] = n
    total = max(int(contexts.sum()), 1)
    off = lower[np.minimum(contexts, 3)]
    unigram = (contexts - off) / total + max(off.sum() / total, 1e-9) / size
    frequent = sorted(bigrams.orderBy(F.desc("n"), "key").limit(FREQUENT).collect())
    keys, counts = np.array(frequent, np.int64).reshape(-1, 2).T
    unknown = -float(np.log(max(distinct - len(ids), 1)))
    return Model(ids, backoff, totals, unigram, discounts, unknown, keys.astype(np.uint32), counts), bigrams


def log_probabilities(model: Model, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Natural log of each bigram's probability, given how often it was seen."""
    context, word = keys >> np.uint32(16), keys & np.uint32(0xFFFF)
    seen = (counts - model.discounts[np.minimum(counts, 3)]) / np.maximum(model.totals[context], 1)
    known = np.log(np.maximum(seen, 0) + model.backoff[context] * model.unigram[word])
    return known + model.unknown * (word == UNKNOWN)


def _look_up(keys: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counts of ``keys`` in a sorted table; 0 where it lacks them."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, counts[at], 0)


def score(docs: DataFrame, model: Model, bigrams: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_probability`` (sum over its words) of
    every document of ``docs`` (``doc_id``, ``text``), and ``without_own``: that
    sum if the model hadn't counted the bigrams of this document, one of its own."""
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per piece of a batch with its documents and their sums so far,
        and a row per shard that may have counts of their bigrams."""
        known, task = shared.value, TaskContext.get().partitionId() << 32
        for number, (ids, first, texts) in enumerate((b.column(0), *piece) for b in batches for piece in _pieces(b.column(1))):
            keys = [_bigrams(known.ids, t) for t in texts]
            words = np.array([len(k) for k in keys], np.int64)
            every, doc = np.concatenate([*keys, np.zeros(0, np.uint32)]), np.repeat(np.arange(len(keys), dtype=np.int32), words)
            sums, rare, own = np.zeros((2, len(keys))), [np.zeros(0, np.int64)], _repeats(doc, every)
            for at in range(0, len(every), SLICE):
                part = every[at : at + SLICE]
                counts = _look_up(part, known.keys, known.counts)
                for total, n in zip(sums, (counts, np.maximum(counts - own[at : at + SLICE], 0))):
                    total += np.bincount(doc[at : at + SLICE], log_probabilities(known, part, n), len(keys))
                rare.append(at + np.flatnonzero(counts == 0))
            rows = [(task + number, -1, np.asarray(ids.slice(first, len(texts))), words, sums)]
            rare = np.concatenate(rare)
            shard = every[rare] % np.uint32(shards)
            rare = rare[np.argsort(shard, kind="stable")]
            bounds = np.searchsorted(np.sort(shard), np.arange(shards + 1)).tolist()
            for s, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if a < b:
                    each, n = np.unique(doc[rare[a:b]], return_counts=True)
                    rows.append((task + number, s, each, n.astype(np.int32), every[rare[a:b]]))
            yield _packed(rows)

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        """The batches' own rows as they are; of the others, what seen bigrams
        add to each document's sum."""
        keys, counts = (np.asarray(counted.column(c).combine_chunks()) for c in ("key", "n"))
        order = np.argsort(keys)
        keys, counts, out = keys[order].astype(np.uint32), counts[order], [_packed([])]
        for part in asked.to_batches(max_chunksize=64):
            rows = []
            for batch, shard, docs_of, words, values in _unpacked(part):
                if shard >= 0:
                    doc, found = np.repeat(np.arange(len(docs_of)), words), _look_up(values, keys, counts)
                    seen = np.flatnonzero(found)
                    every, found, doc = values[seen], found[seen], doc[seen]
                    unseen = log_probabilities(shared.value, every, np.zeros_like(found))
                    others = np.maximum(found - _repeats(doc, every), 0)
                    gains = (log_probabilities(shared.value, every, n) - unseen for n in (found, others))
                    values = np.array([np.bincount(doc, gain, len(docs_of)) for gain in gains])
                    words = np.zeros(0, np.int32)
                rows.append((batch, shard, docs_of, words, values))
            out.append(_packed(rows))
        return pa.Table.from_batches(out)

    def add_up(answers: pa.Table) -> pa.Table:
        """One batch's documents with their sums."""
        gains = []
        for part in answers.to_batches():
            for _, shard, docs_of, words, values in _unpacked(part, answered=True):
                if shard < 0:
                    ids, n_words, total = docs_of, words, values.reshape(2, -1).copy()
                else:
                    gains.append((docs_of, values))
        for docs_of, values in gains:
            total[:, docs_of] += values.reshape(2, -1)
        return pa.table({"doc_id": ids, "n_words": n_words, "log_probability": total[0], "without_own": total[1]})

    asked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ask, PACKED)
    # A batch's own row needs no counts; these are dealt over all shards.
    own = F.pmod(F.xxhash64("batch"), F.lit(shards)).cast("int")
    asked = asked.withColumn("to", F.when(F.col("shard") < 0, own).otherwise(F.col("shard")))
    counted = bigrams.select("key", "n", (F.col("key") % shards).cast("int").alias("to"))
    answers = asked.groupBy("to").cogroup(counted.groupBy("to")).applyInArrow(answer, PACKED)
    parts = answers.groupBy("batch").applyInArrow(add_up, "doc_id long, n_words long, log_probability double, without_own double")
    return parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in parts.columns if c != "doc_id"))


# A batch of documents at one shard (-1: the batch itself). The arrays are packed
# as bytes: documents (ids; else places in the batch), words of each, and values
# (sums; else bigram keys, and sums in the answer).
PACKED = "batch long, shard int, docs binary, words binary, values binary"
_PACKED_TYPES = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*((b, s, d.tobytes(), w.tobytes(), v.tobytes()) for b, s, d, w, v in rows))) or [[]] * 5
    names = [c.split(" ")[0] for c in PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PACKED_TYPES)], names)


def _unpacked(batch: pa.RecordBatch, answered: bool = False) -> Iterator[tuple]:
    for r in batch.to_pylist():
        whole = r["shard"] < 0
        count = np.int64 if whole else np.int32
        values = np.float64 if whole or answered else np.uint32
        yield r["batch"], r["shard"], np.frombuffer(r["docs"], count), np.frombuffer(r["words"], count), np.frombuffer(r["values"], values)


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity and verdict of every document of ``docs`` (``doc_id``,
    ``lang``, ``text``), from the trusted ones: ``labels`` with quality 1 and
    toxic 0.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold``
    and ``kept``. Texts without words have no perplexity and go. ``doc_id`` is
    the key; rows that repeat it are scored together. A null language has its
    own threshold; a language without trusted documents takes the largest one,
    and without any trusted document all texts with words stay."""
    trusted = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
    trusted = materialize(trusted)
    ids = F.broadcast(trusted) if trusted.count() <= BROADCAST_IDS else trusted
    model, bigrams = train(docs.join(ids, "doc_id").select("text"))
    scores = score(docs.where("doc_id is not null"), model, bigrams)
    languages = docs.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    scored = materialize(languages.join(scores, "doc_id", "left"))
    means = scored.where("n_words > 0").groupBy("lang").agg((F.sum("log_probability") / F.sum("n_words")).alias("mean"))
    means = F.broadcast(means.withColumnRenamed("lang", "_lang"))

    def perplexity(total: str) -> Column:
        smoothed = (PRIOR_WORDS * F.col("mean") + F.col(total)) / (PRIOR_WORDS + F.col("n_words"))
        return F.when(F.col("n_words") > 0, F.exp(-smoothed))

    scored = scored.join(means, scored["lang"].eqNullSafe(means["_lang"]), "left").drop("_lang")
    scored = scored.withColumn("perplexity", perplexity("log_probability"))
    reached = scored.join(trusted, "doc_id", "left_semi").withColumn("reached", perplexity("without_own"))
    limits = reached.groupBy("lang").agg(F.percentile_approx("reached", QUANTILE, 10_000).alias("limit"))
    limits = materialize(limits.withColumnRenamed("lang", "_lang"))
    largest = limits.agg(F.max("limit")).first()[0]
    judged = scored.join(F.broadcast(limits), scored["lang"].eqNullSafe(limits["_lang"]), "left")
    threshold = F.coalesce("limit", F.lit(largest).cast("double"), F.lit(float("inf")))
    return judged.withColumn("threshold", threshold).select(
        "doc_id", "lang", F.coalesce("n_words", F.lit(0)).alias("n_words"), "perplexity", "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept"),
    )
