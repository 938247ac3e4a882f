"""Comparison of file versions, on files built here."""

from __future__ import annotations

import math

import numpy as np

from driftline.operators import versions
from tests.cdf_writer import write


def _file(mode: bytes, temp: list[float] | None, psal: list[float] | None, n_prof: int = 1) -> bytes:
    levels = len(temp or psal or [0.0])
    values = [(n, v) for n, v in (("TEMP", temp), ("PSAL", psal)) if v is not None]
    return write(
        [("N_PROF", n_prof), ("N_LEVELS", levels)],
        [("DATA_MODE", "char", ("N_PROF",), np.array([mode] * n_prof, dtype="S1"))]
        + [(n, "float", ("N_PROF", "N_LEVELS"), np.array([v] * n_prof, dtype="f4").reshape(n_prof, levels)) for n, v in values],
    )


def test_each_version_against_the_one_before(spark):
    fill = 99999.0
    files = [
        ("a", "1", _file(b"R", [1.0, 2.0, fill, 4.0], [35.0, 35.0, 35.0, 35.0])),
        ("a", "1", _file(b"R", [1.0, 2.0, fill, 4.0], [35.0, 35.0, 35.0, 35.0])),
        ("a", "2", b"no such file"),
        ("a", "3", _file(b"D", [1.0, 2.5, math.nan], None)),
        ("a", "4", _file(b"D", [fill, 2.5, 3.0], [35.0, 35.0, 35.0])),
        ("b", "1", _file(b" ", [1.0], [2.0])),
        ("b", "2", _file(b"A", [1.0], [2.0], n_prof=0)),
        ("b", "3", _file(b"A", [fill], [2.0])),
        ("c", "1", _file(b"R", [1.0], [2.0])),
    ]
    found = versions.reissue_changes(spark.createDataFrame(files, "url string, version string, content binary")).collect()
    assert {tuple(r) for r in found} == {
        ("a", "1", "3", "R", "D", 4, 3, 1, 0.5, None, None),
        ("a", "3", "4", "D", "D", 3, 3, 2, 0.0, None, None),
        ("b", "1", "3", None, "A", 1, 1, 1, None, 0, 0.0),
    }
