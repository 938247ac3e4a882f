"""Joining sets to themselves with a signature tree, inside one task.

A set's signature counts its elements per hash bucket. Read in unary (bit k of
a bucket is on when at least k elements fall in it) it is a bitmap whose AND
with another's has at least as many bits on as the sets have common elements,
also when elements share a bucket. A node's signature is the OR of its
children's, which is the element-wise maximum of the counts, and it keeps the
smallest and largest set size below it.

``connect`` walks the tree against itself. A pair of nodes is left out when
even the largest possible overlap can't reach the wanted similarity, or when
everything below both already is in one component. Sets are put in the order of
their smallest hashes first, so that similar sets tend to be neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BUCKETS = 1024


@dataclass
class Node:
    """The sets at positions first to last - 1."""

    first: int
    last: int
    signature: np.ndarray
    smallest: int
    largest: int
    left: Node | None = None
    right: Node | None = None


def signature(items: np.ndarray) -> np.ndarray:
    counts = np.bincount((items % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    return np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)


def build(sets: Sequence[np.ndarray], first: int, last: int) -> Node:
    if last - first == 1:
        n = len(sets[first])
        return Node(first, last, signature(sets[first]), n, n)
    middle = (first + last) // 2
    left, right = build(sets, first, middle), build(sets, middle, last)
    return Node(
        first,
        last,
        np.maximum(left.signature, right.signature),
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        left,
        right,
    )


def may_link(a: Node, b: Node, percent: int) -> bool:
    """Whether sets below ``a`` and ``b`` can have a Jaccard similarity of
    ``percent`` hundredths: overlap >= percent / (100 + percent) of both sizes."""
    least = percent * (a.smallest + b.smallest)
    if (100 + percent) * min(a.largest, b.largest) < least:
        return False
    return (100 + percent) * int(np.minimum(a.signature, b.signature).sum(dtype=np.int64)) >= least


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted distinct arrays are that similar, exactly."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def connect(sets: Sequence[np.ndarray], percent: int, labels: np.ndarray | None = None) -> np.ndarray:
    """A label per set, equal for sets that links connect.

    ``labels`` are components known before: sets with equal labels need no
    comparison. No set may be empty."""
    n = len(sets)
    _, labels = np.unique(np.arange(n) if labels is None else labels, return_inverse=True)
    if n < 2:
        return labels
    order = sorted(range(n), key=lambda i: int(sets[i][0]))
    ordered, label = [sets[i] for i in order], labels[order]
    root = build(ordered, 0, n)
    pending = [(root, root)]
    while pending:
        a, b = pending.pop()
        one = label[a.first]
        if one == label[b.first] and (label[a.first : a.last] == one).all() and (label[b.first : b.last] == one).all():
            continue
        if a is b:
            pending += [(a.left, a.right), (a.right, a.right), (a.left, a.left)]
        elif not may_link(a, b, percent):
            continue
        elif a.left is None and b.left is None:
            if linked(ordered[a.first], ordered[b.first], percent):
                label[label == label[b.first]] = one
        elif b.left is None or (a.left is not None and a.last - a.first >= b.last - b.first):
            pending += [(a.right, b), (a.left, b)]
        else:
            pending += [(a, b.right), (a, b.left)]
    out = np.empty(n, np.int64)
    out[order] = label
    return out
