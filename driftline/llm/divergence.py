"""Quality rules by the divergence of a text's histograms from its language's.

Each document has two histograms: its characters by class, and its words by the
language's most common words (all others in one bin). The language's reference
is the mean of its documents' shares. A document whose Jensen-Shannon distance
from either reference is too large is no running text of that language: lists
of odd symbols, shouting, tables or word salad. Short documents have too few
words for a histogram and keep the benefit of the doubt.

Plain counts of each text (words, symbols, repeated lines and repeated passages)
come from the same pass and give a base rule that fails a document outright.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.operators.joins import materialize

GAPS = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5
COMMON_WORDS = 50
# Documents with fewer words have no histogram test.
MIN_WORDS = 50
# Running text of its language hardly ever gets that far from the references.
MAX_CLASS_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.43

#: Character classes as regular expressions; all other characters but white space are one more.
CLASSES = {"lower": r"\p{Ll}", "upper": r"\p{Lu}", "digit": r"\p{Nd}", "mark": r"[.,;:!?'\"()-]"}
BINS = (*CLASSES, "other")
# Languages whose references every task gets; a row each.
BROADCAST_LANGUAGES = 10_000


def _n_matching(text: Column, pattern: str) -> Column:
    """Characters of ``text`` in a class, counted as what stays of it."""
    negated = f"[^{pattern[1:-1]}]+" if pattern.startswith("[") else rf"\P{pattern[2:]}+"
    return F.length(F.regexp_replace(text, negated, "")).cast("long")


def text_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts of every text (``doc_id``, ``text``, and the columns ``keep``).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside 5-word windows that occur twice or more in
    the text) and a count per character class. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", *keep, text.alias("text")).select(
        "*", F.filter(F.split("text", GAPS), lambda x: x != "").alias("words"), lines.alias("lines")
    )
    # One hash per window, in order; texts with fewer words have none.
    last = F.size("words") - WINDOW_WORDS + 1
    window = F.transform(
        F.slice("words", F.lit(1), F.greatest(last, F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, WINDOW_WORDS))),
    )
    counted = split.select(
        "doc_id",
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", GAPS, "")).cast("long").alias("word_chars"),
        _n_matching(F.col("text"), "[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        *(_n_matching(F.col("text"), pattern).alias(name) for name, pattern in CLASSES.items()),
        window.alias("windows"),
    )
    # Equal windows are neighbours once sorted; only texts with any get this far.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    found = F.filter(
        "placed",
        lambda x, i: (F.when(i > 0, F.get("placed", i - 1)["h"]).eqNullSafe(x["h"])) | F.get("placed", i + 1)["h"].eqNullSafe(x["h"]),
    )
    starts = F.sort_array(F.transform(found, lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW_WORDS), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    counted = counted.withColumn("placed", placed).drop("windows")
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed")


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _term(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, in bits."""
    m = (p + q) / 2
    return (F.when(p > 0, p * F.log2(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / m)).otherwise(0.0)) / 2


def common_words(docs: DataFrame) -> DataFrame:
    """``_lang`` and ``ranks`` of every language of ``docs`` (``lang``,
    ``text``): a map from its ``COMMON_WORDS`` most frequent words to their rank."""
    words = docs.select("lang", F.explode(F.split(F.lower("text"), GAPS)).alias("word")).where("word != ''")
    totals = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    common = totals.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    ranks = F.map_from_entries(F.collect_list(F.struct("word", "rank"))).alias("ranks")
    return common.groupBy(F.col("lang").alias("_lang")).agg(ranks)


def _with_language(docs: DataFrame, languages: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``languages``, one row per ``_lang``, which
    goes to every task while there are few of them."""
    languages = materialize(languages)
    if languages.count() <= BROADCAST_LANGUAGES:
        languages = F.broadcast(languages)
    return docs.join(languages, docs["lang"].eqNullSafe(languages["_lang"]), "left").drop("_lang")


def _histograms(docs: DataFrame) -> DataFrame:
    """Replaces ``ranks`` by ``common``: how often (``n``) the text has each of
    its language's common words (``rank``), for those that it has."""
    words = F.split(F.lower("text"), GAPS)
    ranks = F.filter(F.transform(words, lambda w: F.try_element_at("ranks", w)), lambda r: r.isNotNull())
    placed = docs.withColumn("ranks", F.sort_array(ranks))
    # Equal ranks are neighbours; the places where they end give their numbers.
    ends = F.filter(
        F.transform("ranks", lambda r, i: F.struct(r.alias("rank"), (i + 1).alias("end"))),
        lambda x: ~F.get("ranks", x["end"]).eqNullSafe(x["rank"]),
    )
    placed = placed.withColumn("ends", ends).drop("ranks")

    def counted(x: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("ends", i - 1)["end"]).otherwise(0)
        return F.struct(x["rank"].alias("rank"), (x["end"] - before).alias("n"))

    return placed.withColumn("common", F.transform("ends", counted)).drop("ends")


def _references(usable: DataFrame) -> DataFrame:
    """Each language's mean shares: ``q_*`` by character class, ``q`` by rank of
    common word, and their sum ``known``."""
    classes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"), *(F.avg(f"p_{c}").alias(f"q_{c}") for c in BINS))
    found = usable.select("lang", "n_words", F.explode("common").alias("c"))
    words = found.groupBy("lang", "c.rank").agg(F.sum(F.col("c.n") / F.col("n_words")).alias("p"))
    words = words.groupBy(F.col("lang").alias("_lang")).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "p"))).alias("p"), F.sum("p").alias("known")
    )
    joined = classes.join(words, classes["lang"].eqNullSafe(words["_lang"]), "left").drop("_lang")
    return joined.select(
        F.col("lang").alias("_lang"),
        *(f"q_{c}" for c in BINS),
        F.transform_values("p", lambda _, p: p / F.col("docs")).alias("q"),
        F.coalesce(F.col("known") / F.col("docs"), F.lit(0.0)).alias("known"),
    )


def _word_divergence() -> Column:
    """Common words that the text lacks add half their share each; all other
    words are one bin."""
    zero = F.struct(*(F.lit(0.0).alias(c) for c in ("terms", "p", "q")))

    def add(a: Column, x: Column) -> Column:
        p, q = x["n"] / F.col("n_words"), F.coalesce(F.try_element_at("q", x["rank"]), F.lit(0.0))
        return F.struct((a["terms"] + _term(p, q)).alias("terms"), (a["p"] + p).alias("p"), (a["q"] + q).alias("q"))

    known = F.col("known")
    return F.aggregate("common", zero, add, lambda a: a["terms"] + (known - a["q"]) / 2 + _term(1 - a["p"], 1 - known))


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict of every row of ``docs`` (``doc_id``,
    ``lang``, ``text``).

    Adds to ``text_counts``: ``base_failed``, ``class_distance``,
    ``word_distance`` (null for short or failed texts) and ``kept``. A null
    language is a language of its own. Repeated rows are judged alike."""
    docs = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    counts = text_counts(_histograms(_with_language(docs, common_words(docs))), "lang", "common")
    counts = materialize(counts.withColumn("base_failed", base_failed()))
    other = F.col("word_chars") - sum((F.col(c) for c in CLASSES), F.lit(0))
    shares = counts.withColumn("other", F.greatest(other, F.lit(0))).withColumns(
        {f"p_{c}": F.coalesce(F.try_divide(F.col(c), F.col("word_chars")), F.lit(0.0)) for c in BINS}
    )
    usable = (F.col("n_words") >= MIN_WORDS) & ~F.col("base_failed")
    judged = _with_language(shares, _references(shares.where(usable)))
    classes = sum((_term(F.col(f"p_{c}"), F.col(f"q_{c}")) for c in BINS), F.lit(0.0))
    judged = judged.withColumns({
        "class_distance": F.sqrt(F.greatest(classes, F.lit(0.0))),
        "word_distance": F.when(usable, F.sqrt(F.greatest(_word_divergence(), F.lit(0.0)))),
    })
    odd = (F.col("n_words") >= MIN_WORDS) & (
        (F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    )
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False)))
    return judged.select(*counts.drop("common").columns, "class_distance", "word_distance", "kept")
