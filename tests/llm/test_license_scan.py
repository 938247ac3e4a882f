"""Licence scans against plain searches in made-up texts."""

from __future__ import annotations

import random
import re

from driftline.llm import license_scan
from driftline.llm.license_notices import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _longest(words: list[str], end: int, notices: list[list[str]]) -> int:
    """Words of the longest run that ends there and that a notice has too."""
    return max(
        (k for k in range(1, end + 2) for n in notices for at in range(len(n) - k + 1) if n[at : at + k] == words[end - k + 1 : end + 1]),
        default=0,
    )


def test_runs_are_the_longest_that_some_notice_has():
    rng = random.Random(6)
    notices = [("n", " ".join(rng.choices("abc", k=rng.randint(1, 9)))) for _ in range(12)]
    scanner = license_scan.Scanner([("p", "a b"), ("q", "b")], notices)
    known = [["a", "b"], ["b"], *(t.split() for _, t in notices)]
    for _ in range(60):
        words = rng.choices("abcx", [4, 4, 4, 1], k=25)
        longest = [_longest(words, i, known) for i in range(len(words))] + [0]
        ends = {(i, n) for i, (n, after) in enumerate(zip(longest, longest[1:])) if n and after <= n}
        *found, last = scanner.runs(" ".join(words).encode())
        assert last == (len(words), 0, 0) and {(i, n) for i, n, _ in found if n > 0} == ends
        spans = scanner.scan(" ".join(words).encode())[1]
        assert {s.first_word for s in spans if s.label == "p"} == {i for i in range(24) if words[i : i + 2] == ["a", "b"]}
        assert {s.first_word for s in spans if s.label == "q"} == {i for i, w in enumerate(words) if w == "b"}


def test_phrases_and_notices_in_texts(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "CHUNK_BYTES", 64)
    mit = next(t for label, t in NOTICES if label == "mit" and len(t) > 200)
    reworded = mit.replace("hereby", "now").replace("associated", "related")
    texts = [
        None, "", " \n", "x" * 500, "É the MIT-License, the mit\nlicense. Mit licensé",
        f"some words {reworded} and more", "Licensed under CC BY-NC 4.0.", "licensed under the terms of the club",
        "This work is licensed under the GNU General Public License, version 3.", "words " * 3000 + "apache LICENSE",
        "permission is granted to any person to use this pool",
    ]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(_lower(text or ""))
        places = {(label, at) for label, p in PHRASES for at in range(len(words)) if words[at : at + len(p.split())] == p.split()}
        assert found[i].n_words == len(words)
        assert {(s.label, s.first_word) for s in found[i].spans if s.phrase} == places
    notices = {i: {s.label for s in r.spans if not s.phrase} for i, r in found.items()}
    assert {i: n for i, n in notices.items() if n} == {5: {"mit"}, 6: {"cc-by-nc-4.0"}, 8: {"gpl-3.0"}}
    span = found[5].spans[0]
    # "permission is", before the first changed word, is too short a run.
    assert (span.first_word, span.last_word) == (5, 1 + len(WORD.findall(mit))) and 0.8 < span.coverage < 1
