"""Licence scans: known notices found in whole texts, also when reworded in places.

All notices together make one generalised suffix automaton over their words. It
is small, built once and sent to the tasks. Each text streams through it word by
word; at every word the automaton knows the longest run of words ending there
that some notice has too (the text's matching statistics). Phrases count where
they stand whole. Long runs of one notice that follow each other, in the text as
in the notice, are chained into a span, which says how much of the notice it
covers. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.license_notices import NOTICES, PHRASES
from driftline.session import ship_package

# Words of a run that can join a span, and words that may differ between two such runs.
MIN_RUN, MAX_GAP = 3, 8
# Part of a notice from which a span counts as that notice.
MIN_COVERAGE = 0.8
# Bytes of a text that are split into words at once.
CHUNK_BYTES = 1 << 20

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
# Digits, letters in lower case and all non-ASCII characters make words.
_WORD_BYTES = bytes(b + 32 if b in _UPPER else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

SPAN = "struct<label: string, phrase: boolean, first_word: long, last_word: long, coverage: double>"


class Span(NamedTuple):
    """A phrase or notice in a text: its first and last word there, counted
    from 0, and the part of its words that were found."""

    label: str
    phrase: bool
    first_word: int
    last_word: int
    coverage: float


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists of bounded size."""
    at = 0
    while at < len(text):
        part = text[at : at + CHUNK_BYTES].translate(_WORD_BYTES)
        if at + len(part) < len(text):
            # Up to the last gap; a longer word is taken whole.
            cut = part.rfind(b" ") + 1
            while not cut:
                more = text[at + len(part) : at + len(part) + CHUNK_BYTES].translate(_WORD_BYTES)
                gap = more.find(b" ") if more else 0
                part += more if gap < 0 else more[:gap]
                cut = len(part) if gap >= 0 else 0
            part = part[:cut]
        at += len(part)
        yield part.split()


class Automaton:
    """The generalised suffix automaton of word sequences.

    A state stands for runs of words that end at the same places of the
    sequences; ``places`` lists these as (sequence, position of the last word)."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            state = 0
            for position, word in enumerate(sequence):
                state = self._extend(state, self.ids.setdefault(word, len(self.ids)))
                ends += [[] for _ in range(len(self.next) - len(ends))]
                ends[state].append((number, position))
        self._order(ends)

    def _new(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of the parent's longest run and ``word``, by itself."""
        found = self.next[parent][word]
        if self.length[found] == self.length[parent] + 1:
            return found
        copy = self._new(dict(self.next[found]), self.link[found], self.length[parent] + 1)
        self.link[found] = copy
        while parent >= 0 and self.next[parent].get(word) == found:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        made = self._new({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = made
            last = self.link[last]
        if last >= 0:
            self.link[made] = self._split(last, word)
        return made

    def _order(self, ends: list[list[tuple[int, int]]]) -> None:
        """Lists all places so that those of a state stand together."""
        below: list[list[int]] = [[] for _ in self.next]
        for state, link in enumerate(self.link[1:], 1):
            below[link].append(state)
        self._places: list[tuple[int, int]] = []
        self._bounds = [(0, 0)] * len(self.next)
        pending = [(0, -1)]
        while pending:
            state, first = pending.pop()
            if first >= 0:
                self._bounds[state] = (first, len(self._places))
                continue
            pending.append((state, len(self._places)))
            self._places += ends[state]
            pending += [(s, -1) for s in below[state]]

    def places(self, state: int) -> list[tuple[int, int]]:
        first, last = self._bounds[state]
        return self._places[first:last]


class Scanner:
    """Finds the spans of phrases and notices, given as (label, text), in texts."""

    def __init__(self, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]):
        self.known = [*phrases, *notices]
        self.n_phrases = len(phrases)
        sequences = [[w for part in words_of(text.encode()) for w in part] for _, text in self.known]
        self.sizes = [len(s) for s in sequences]
        self.automaton = Automaton(sequences)
        # By state: the phrases that end with it, also those that are only a part of its runs.
        self.ending: list[list[int]] = [[] for _ in self.automaton.link]
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            shorter, longest = self.automaton.link[state], self.automaton.length[state]
            own = [n for n, last in self.automaton.places(state) if n < self.n_phrases and last == self.sizes[n] - 1]
            own = [n for n in own if self.automaton.length[shorter] < self.sizes[n] <= longest]
            self.ending[state] = own + self.ending[shorter]

    def runs(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """The number of the last word, length and state of every run in the
        text that can't go on, and of those at whose end a phrase ends. Comes
        with a last one of length 0, whose number is the number of words."""
        ids, following, link, length = self.automaton.ids, self.automaton.next, self.automaton.link, self.automaton.length
        ending, state, size, at = self.ending, 0, 0, 0
        for words in words_of(text):
            known = np.fromiter((ids.get(w, -1) for w in words), np.int32, len(words))
            last = -1
            for i in np.flatnonzero(known >= 0).tolist():
                if i != last + 1 and size:
                    yield at + last, size, state
                    state = size = 0
                word, last = int(known[i]), i
                if word not in following[state]:
                    if size:
                        yield at + i - 1, size, state
                    while word not in following[state]:
                        state = link[state]
                        size = length[state]
                state = following[state][word]
                size += 1
                if ending[state]:
                    yield at + i, -size, state
            if last != len(words) - 1 and size:
                yield at + last, size, state
                state = size = 0
            at += len(words)
        if size:
            yield at - 1, size, state
        yield at, 0, 0

    def scan(self, text: bytes) -> tuple[int, list[Span]]:
        """The number of words of a text, and its spans in order of their ends."""
        spans: list[Span] = []
        # By notice: first and last word in the text, last word in the notice, words found.
        chains: dict[int, tuple[int, int, int, int]] = {}

        def close(n: int) -> None:
            first, last, _, found = chains.pop(n)
            if found >= MIN_COVERAGE * self.sizes[n]:
                spans.append(Span(self.known[n][0], False, first, last, found / self.sizes[n]))

        for at, size, state in self.runs(text):
            if size < 0:
                spans += [Span(self.known[n][0], True, at - self.sizes[n] + 1, at, 1.0) for n in self.ending[state] if self.sizes[n] <= -size]
                continue
            if size < MIN_RUN:
                continue
            ends: dict[int, list[int]] = {}
            for n, last in self.automaton.places(state):
                if n >= self.n_phrases:
                    ends.setdefault(n, []).append(last)
            for n, lasts in ends.items():
                if n in chains:
                    first, before, there, found = chains[n]
                    near = at - size - before <= MAX_GAP
                    further = [last for last in sorted(lasts) if last > there and last - size - there <= MAX_GAP]
                    if near and further:
                        # A word counts once, though runs may overlap in the text or in the notice.
                        chains[n] = (first, at, further[0], found + min(size, further[0] - there, at - before))
                        continue
                    if near and size <= found:
                        continue
                    close(n)
                chains[n] = (at - size + 1, at, min(lasts), size)
        for n in list(chains):
            close(n)
        return at, sorted(spans, key=lambda s: (s.last_word, s.first_word, s.label))


def find_licenses(
    texts: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``spans`` of every row of ``texts``
    (``doc_id``, ``text``).

    A span has its ``label``, whether it's a ``phrase`` or a notice, its
    ``first_word`` and ``last_word`` in the text and its ``coverage`` from
    ``MIN_COVERAGE`` to 1. Texts may have any length; a null text is empty and
    has no spans. Repeated rows are scanned each on their own."""
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Scanner(phrases, notices))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("coverage", pa.float64())])
        for batch in batches:
            found = [shared.value.scan(t.as_py()) for t in batch.column(1)]
            spans = pa.array([[s._asdict() for s in spans] for _, spans in found], pa.list_(kinds))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in found], pa.int64()), spans], ["doc_id", "n_words", "spans"])

    rows = texts.select("doc_id", F.coalesce("text", F.lit("")).cast("binary"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, n_words long, spans array<{SPAN}>")
