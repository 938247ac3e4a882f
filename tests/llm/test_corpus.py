"""The corpus operators against plain Python versions, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftline.llm import (
    components,
    divergence,
    exact,
    fuzzy_lines,
    host_trust,
    jobs,
    kneser_ney,
    mixing,
    packing,
    passages,
    shingle_join,
    signature_tree,
    token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"


def _texts() -> list[str | None]:
    """Made-up texts: odd ones, copies, near copies and a very long one."""
    rng = random.Random(5)
    words = ["the", "of", *("".join(rng.choices("abcdeßé", k=rng.randint(2, 8))) for _ in range(400))]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(40)]
    near = []
    for text in base[:15]:
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        near.append(" ".join(changed))
    odd = [None, None, "", "   \n\t ", "one", "One", "a b c", "A  b\nc", "x y\u0085z <|endoftext|> \r\n\n  end ", "#$% | &&", "😀 " * 30]
    return odd + base + base[:7] * 3 + near + [" ".join(rng.choices(words, k=9000))] + ["same line again and again here\n" * 5]


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["b", "a", None, "é"]
    rows = [(i, t, ["en", "de", None][i % 3], sources[i % 4], 0, "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def tokenizer_path():
    return jobs.tokenizer_path()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 200), (300, 200), (None, 5)]
    found = components.components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200
    }
    assert components.components(spark.createDataFrame([], "x long, y long")).count() == 0


def _links(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("task_shingles", [2_000_000, 150])
def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch, task_shingles):
    monkeypatch.setattr(shingle_join, "TASK_SHINGLES", task_shingles)
    monkeypatch.setattr(shingle_join, "ANCHORS", 1)
    found = shingle_join.shingle_components(docs.select(F.col("doc_id").alias("id"), "text")).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == _links(texts)
    assert len(found) == len(texts)


def test_signature_tree_finds_every_link():
    rng = np.random.default_rng(3)
    base = [np.unique(rng.integers(0, 2**63, 60, np.uint64)) for _ in range(20)]
    sets = [np.unique(np.r_[b[k:], rng.integers(0, 2**63, k, np.uint64)]) for b in base for k in (0, 4, 8, 15)]
    labels = signature_tree.connect(sets, 80)
    want = {(i, j) for i in range(80) for j in range(i) if signature_tree.linked(sets[i], sets[j], 80)}
    assert want and all(labels[i] == labels[j] for i, j in want)
    assert len(set(labels.tolist())) == len(set(signature_tree.connect(sets[::-1], 80).tolist()))


@pytest.mark.parametrize("identifier", [F.xxhash64, lambda c: F.length(c).cast("long")])
def test_exact_groups_also_when_identifiers_collide(docs, texts, identifier):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups["".join(WORD.findall(t))].append((-len(t), i))
    for r in exact.exact_groups(docs, identifier).collect():
        whole = "".join(WORD.findall(texts[r.doc_id]))
        keep = min(groups[whole])[1]
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[whole]), keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert exact.keep_one(docs).count() == len(groups)


def test_mix_comes_near_its_targets(docs, texts):
    rows = mixing.copies(docs).collect()
    assert len(rows) == len(texts) and set(rows) == set(mixing.copies(docs).collect())
    taken, size, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id])) and 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
        size[r.source] += r["size"]
        target[r.source] = r.target
    largest = max(r["size"] for r in rows)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-3
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= largest for s in size)
    assert mixing.mix(docs).count() == sum(r.copies for r in rows)


def test_token_counts_and_packing_round_trip(docs, texts, tokenizer_path):
    whole = Tokenizer.from_file(tokenizer_path)
    ids = {i: whole.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    for r in token_counts.count_tokens(docs, tokenizer_path).collect():
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), len(ids[r.doc_id]), len(ids[r.doc_id]) > 512)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer_path).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        windows[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for i in texts:
        assert [t for _, p in sorted(pieces[i]) for t in p] == ids[i] + [packing.END_OF_TEXT]
    for placed in windows.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW
    assert sum(sum(n for _, n in w) < packing.WINDOW for w in windows.values()) <= docs.rdd.getNumPartitions()


def test_text_counts_of_quality_rules(docs, texts):
    for r in divergence.judge(docs).collect():
        t = texts[r.doc_id]
        words, lines, places = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)], defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        repeated = {k for p in places.values() if len(p) > 1 for i in p for k in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in t)
        assert not (r.base_failed and r.kept)


def test_trusted_text_scores_better_than_noise(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    # Made-up language: each word is followed by one of three others.
    def text(n):
        at, out = 0, []
        for _ in range(n):
            at = (at * 3 + rng.randrange(3)) % 60
            out.append(words[at])
        return " ".join(out)

    good = [(i, "en", text(80)) for i in range(200)]
    noise = [(1000 + i, "en", " ".join(rng.choices(["zz%%", "q|", *words], k=80))) for i in range(40)]
    docs = spark.createDataFrame([*good, *noise, (2000, "en", None), (2001, None, "w1")], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in kneser_ney.classify(docs, labels).collect()}
    assert len(kept) == 242 and not kept[2000]
    assert sum(kept[i] for i in range(100, 200)) >= 90
    assert sum(kept[1000 + i] for i in range(40)) <= 4
    assert kneser_ney.classify(docs.limit(0), labels).count() == 0


def test_every_trusted_document_trains_and_sets_the_threshold(spark):
    # Made-up texts: each has a word of its own, which makes it as likely as the others.
    docs = spark.createDataFrame([(i, "en", f"a b c d{i} " * 5) for i in range(40)], "doc_id long, lang string, text string")
    model, bigrams = kneser_ney.train(docs.select("text"))
    assert len(model.ids) == 43
    scores = kneser_ney.score(docs, model, bigrams).collect()
    assert len(scores) == 40 and all(r.without_own < r.log_probability < 0 for r in scores)
    for trusted in ([3], range(40)):
        labels = spark.createDataFrame([(i, 1, 0) for i in trusted], "doc_id long, quality int, toxic int")
        found = {r.doc_id: r for r in kneser_ney.classify(docs, labels).collect()}
        # Even a single trusted document is used for both.
        assert all(found[i].kept and found[i].threshold < float("inf") for i in trusted)


def test_repeated_lines(spark):
    rng = random.Random(2)
    def words(n):
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    passage = words(60)
    close = [*passage[:30], "other", *passage[31:]]
    rows = [(i, "\n".join([" ".join(words(40)), " ".join(passage if i % 2 else close), "short"])) for i in range(6)]
    docs = spark.createDataFrame([*rows, (9, None), (10, "")], "doc_id long, text string")
    lines = {(r.doc_id, r.line_no) for r in fuzzy_lines.repeated_lines(docs).collect()}
    assert lines == {(i, k) for i in range(1, 6) for k in (1, 2)}


def test_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(9)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    def broken(text):
        return "".join(w + rng.choice([" ", " ", "\n", "  \t"]) for w in text)

    shared = [words(n) for n in (50, 70, 300)]
    rows, places = [], {}
    for i in range(60):
        before, passage = words(rng.randrange(90)), shared[i % 3]
        if i % 5 == 4:
            passage = [*passage[:25], "changed", *passage[26:]]
        places[i] = len(before), len(passage)
        rows.append((i, broken(before + passage + words(rng.randrange(90))).upper() if i % 2 else broken(before + passage)))
    own = [(100 + i, " ".join(words(120))) for i in range(20)]
    odd = [(200, None), (201, ""), (202, " \n"), (203, "same " * 5000), (204, "other " * 20_000), rows[7]]
    docs = spark.createDataFrame([*rows, *own, *odd], "doc_id long, text string").withColumns({"gone": F.lit(1), "_gone": F.lit(2), "of": F.lit(3)})
    found = passages.repeated_passages(docs)
    spans = defaultdict(list)
    for r in found.collect():
        first, n = places[r.doc_id]
        # A paragraph on the edge may have a word or two of its own.
        assert first - 3 <= r.first_word and r.first_word + r.n_words <= first + n + 3
        # A changed part stays in the first document that has it changed.
        assert r.kept_doc_id < r.doc_id and r.kept_doc_id % 3 == r.doc_id % 3
        spans[r.doc_id].append(range(r.first_word, r.first_word + r.n_words))
    assert set(range(3, 60)) - spans.keys() <= {i for i in range(60) if i % 5 == 4} and len(spans) >= 54
    left = passages.remove_passages(docs, found)
    assert left.columns == docs.columns and left.count() == docs.count()
    texts = dict(rows)
    for r in left.where("doc_id < 60").collect():
        gone = {k for span in spans[r.doc_id] for k in span}
        assert r.text.split() == [w for k, w in enumerate(texts[r.doc_id].split()) if k not in gone]


def test_long_runs_of_white_space_have_the_tokens_of_the_library(spark, tokenizer_path):
    whole = Tokenizer.from_file(tokenizer_path)
    texts = [" " * 1_000_000, "\n" * 1_000_000, "a" + " " * 500_000 + "\u3000b", "x\n\n<|endoftext|> \t y  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: len(whole.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, tokenizer_path).collect()} == want
    assert {r.doc_id: r.doc_tokens - 1 for r in packing.pack(docs, tokenizer_path).collect()} == want


def test_mixed_documents_keep_all_their_columns(spark):
    names = ["_id", "_copy", "_copies", "of", "times", "copy"]
    docs = spark.createDataFrame([(i, "a b c", "s", *names) for i in range(4)], ["doc_id", "text", "source", *names])
    assert set(mixing.mix(docs).collect()) == set(docs.collect())


def test_url_rules_and_trust_over_links(spark):
    pages = spark.createDataFrame(
        [
            (1, "http://Good.org/fr/x?y", '<a href="https://friend.example/">x</a>'),
            (2, "http://bad.net/a#b", ""),
            (3, "https://spam.example/x", "<A class=c HREF=//bad.net/a>x</a>"),
            (4, "http://friend.example", None),
            (5, None, None),
            (6, "no url", ""),
            (7, "http://www.example.net/en/q", ""),
            (8, "http://notnet/x", ""),
        ],
        "page_id long, url string, html string",
    )
    found = {r.page_id: tuple(r)[1:5] for r in host_trust.judge_urls(pages, jobs.URL_RULES).collect()}
    assert found == {
        1: ("good.org", "/fr/x", "org/fr/", "allow"),
        2: ("bad.net", "/a", "net/", "block"),
        3: ("spam.example", "/x", None, "block"),
        4: ("friend.example", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("www.example.net", "/en/q", "example.net/en/", "allow"),
        8: ("notnet", "/x", None, "allow"),
    }


def test_distrust_does_not_fade_with_the_number_of_blocked_hosts(spark):
    rows = [(i, f"http://bad{i}.net/", "") for i in range(300)] + [(999, "http://spam.example/", '<a href="http://bad7.net/">x</a>')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    judged = host_trust.judge_urls(pages, jobs.URL_RULES).where("page_id = 999").first()
    assert judged.verdict == "block" and judged.distrust == pytest.approx(0.85 * 0.15)


def test_every_host_that_links_to_a_blocked_one_is_blocked(spark):
    links = '<a href="http://bad.net/">x</a>'
    rows = [(0, "http://bad.net/", ""), *((i, f"http://farm{i}.example/", links) for i in range(1, 51))]
    # One link in thirty leads to a blocked host.
    rows.append((99, "http://news.example/", links + "".join(f'<a href="http://n{i}.example/">x</a>' for i in range(29))))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in host_trust.judge_urls(pages, jobs.URL_RULES).collect()}
    assert verdicts == {i: "block" for i in range(51)} | {99: "allow"}


def test_lines_are_compared_to_their_last_character(spark):
    lines = ["https://a.example/one/page", "https://b.example/other", "2024-01-15", "2024-01-16", "今天天气很好我们去公园玩吧", "今天天气很好我们在家看书吧"]
    long = "x".join(str(k * k) for k in range(40))
    docs = spark.createDataFrame([(0, "\n".join([*lines, long, "y" + long[1:]]))], "doc_id long, text string")
    assert [(r.line_no, r.kept_line_no) for r in fuzzy_lines.repeated_lines(docs).collect()] == [(7, 6)]


def test_similar_lines_are_found_among_many_that_share_most_of_their_text(spark):
    rng = random.Random(3)
    def text(n):
        return "".join(rng.choices("abcdefghijklmnop    ", k=n))

    shared, lines = text(400), []
    for _ in range(150):
        own = text(150)
        lines += [shared + own, shared + own[:60] + "#" + own[61:]]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {(r.doc_id, r.kept_doc_id) for r in fuzzy_lines.repeated_lines(docs).collect()}
    assert found == {(i + 1, i) for i in range(0, 300, 2)}


def test_empty_tables_give_empty_results(docs, tokenizer_path):
    none = docs.limit(0)
    assert shingle_join.shingle_components(none.select(F.col("doc_id").alias("id"), "text")).count() == 0
    for result in (exact.exact_groups(none), mixing.copies(none), divergence.judge(none), fuzzy_lines.repeated_lines(none),
                   passages.repeated_passages(none), packing.pack(none, tokenizer_path), token_counts.count_tokens(none, tokenizer_path)):
        assert result.count() == 0


def test_similar_lines_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(12)
    lines = ["", " \t", "a", "é" * 7, "日本語" * 5, "日本語" * 5, "x" * 300_000, "x" * 299_000 + "y" * 900]
    for _ in range(60):
        line = "".join(rng.choices("abcdé日𝄞 ", k=rng.randrange(5, 160)))
        at = rng.randrange(len(line))
        lines += [line, line[:at] + "#" + line[at + 1 :], line[: rng.randrange(1, len(line) + 1)]]
    sets = [{line[i : i + 8] for i in range(max(len(line) - 7, 1))} if line.strip() else set() for line in lines]
    first = list(range(len(lines)))
    for a, b in combinations(range(len(lines)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and first[a] != first[b]:
            low, high = sorted((first[a], first[b]))
            first = [low if f == high else f for f in first]
    docs = spark.createDataFrame([*enumerate(lines), (999, None)], "doc_id long, text string")
    found = {r.doc_id: r.kept_doc_id for r in fuzzy_lines.repeated_lines(docs).collect()}
    assert found == {i: f for i, f in enumerate(first) if i != f}


def test_the_bitmap_of_shared_keys_grows_with_the_text():
    sizes = [0, 2**31, 2**31 + 1, 6 * 2**30, 2**40]
    assert [passages.places_for(n) for n in sizes] == [2**28, 2**28, 2**29, 2**30, 2**30]


def test_counting_repeated_bigrams_takes_little_memory():
    import tracemalloc

    keys = np.random.default_rng(3).integers(0, 50, 2_000_000).astype(np.uint32)
    doc = np.repeat(np.arange(20_000, dtype=np.int32), 100)
    tracemalloc.start()
    repeats = kneser_ney._repeats(doc, keys)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    counts = np.zeros((20_000, 50), np.int64)
    np.add.at(counts, (doc, keys), 1)
    assert (repeats == counts[doc, keys]).all()
    assert peak < 20 * len(keys)
