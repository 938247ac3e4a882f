"""A minimal NetCDF classic writer for building test files.

It writes fixed-size and record variables with big-endian values and 4-byte
padding, following the public format description, so tests can make files
with NUL padding, missing variables, other types, no profiles and so on.
"""

from __future__ import annotations

import struct

import numpy as np

TYPE_CODES = {"byte": 1, "char": 2, "short": 3, "int": 4, "float": 5, "double": 6}
DTYPES = {"byte": ">i1", "char": "S1", "short": ">i2", "int": ">i4", "float": ">f4", "double": ">f8"}


def _pad(b: bytes) -> bytes:
    return b + b"\x00" * ((4 - len(b) % 4) % 4)


def _name(s: str) -> bytes:
    raw = s.encode()
    return struct.pack(">I", len(raw)) + _pad(raw)


def _attr_list(attrs: dict) -> bytes:
    if not attrs:
        return b"\x00" * 8
    out = struct.pack(">II", 0x0C, len(attrs))
    for key, value in attrs.items():
        out += _name(key)
        if isinstance(value, str):
            raw = value.encode()
            out += struct.pack(">II", 2, len(raw)) + _pad(raw)
        else:
            arr = np.asarray(value, dtype=">f8").ravel()
            out += struct.pack(">II", 6, arr.size) + _pad(arr.tobytes())
    return out


def char_array(texts, width: int) -> np.ndarray:
    """Fixed-width char rows from text; shorter texts are padded with blanks."""
    rows = [t.encode() if isinstance(t, str) else t for t in texts]
    return np.array([r.ljust(width, b" ")[:width] for r in rows], dtype=f"S{width}").view("S1").reshape(len(rows), width)


def write(dims: list[tuple[str, int]], variables: list[tuple[str, str, tuple[str, ...], object]],
          attrs: dict | None = None, version: int = 1, numrecs: int = 0) -> bytes:
    """Bytes of a classic file. ``variables`` are (name, type, dim names, values)."""
    dim_index = {name: i for i, (name, _) in enumerate(dims)}
    record_dim = next((name for name, n in dims if n == 0), None)
    offset_fmt = ">Q" if version == 2 else ">I"

    def header(begins: list[int]) -> bytes:
        out = b"CDF" + bytes([version]) + struct.pack(">I", numrecs)
        out += struct.pack(">II", 0x0A, len(dims)) if dims else b"\x00" * 8
        for name, n in dims:
            out += _name(name) + struct.pack(">I", n)
        out += _attr_list(attrs or {})
        out += struct.pack(">II", 0x0B, len(variables)) if variables else b"\x00" * 8
        for (name, typ, vdims, values), begin in zip(variables, begins):
            out += _name(name) + struct.pack(">I", len(vdims))
            out += b"".join(struct.pack(">I", dim_index[d]) for d in vdims)
            out += b"\x00" * 8
            out += struct.pack(">II", TYPE_CODES[typ], len(_pad(_data(typ, values, vdims, record_dim))))
            out += struct.pack(offset_fmt, begin)
        return out

    fixed = [v for v in variables if not (v[2] and v[2][0] == record_dim)]
    records = [v for v in variables if v[2] and v[2][0] == record_dim]
    size = len(header([0] * len(variables)))
    begins = {}
    pos = size
    for v in fixed:
        begins[v[0]] = pos
        pos += len(_pad(_data(v[1], v[3], v[2], record_dim)))
    slabs = {v[0]: [_pad(np.asarray(v[3], dtype=DTYPES[v[1]])[r : r + 1].tobytes()) for r in range(numrecs)] for v in records}
    for v in records:
        begins[v[0]] = pos
        pos += len(slabs[v[0]][0]) if numrecs else 0
    out = header([begins[v[0]] for v in variables])
    for v in fixed:
        out += _pad(_data(v[1], v[3], v[2], record_dim))
    for r in range(numrecs):
        for v in records:
            out += slabs[v[0]][r]
    return out


def _data(typ: str, values, vdims, record_dim) -> bytes:
    arr = np.asarray(values, dtype=DTYPES[typ])
    if vdims and vdims[0] == record_dim:
        return arr[0:1].tobytes() if arr.shape[0] else b""
    return arr.tobytes()


def profile_file(
    n_prof: int = 1,
    n_levels: int = 3,
    platform: str = "2000001",
    project: str = "  Test Project ",
    pad: bytes = b" ",
    drop: tuple[str, ...] = (),
    temp_type: str = "float",
    version: int = 1,
    juld: float = 25000.5,
    date_update: str = "20240101000000",
    temp_fill_at: int | None = None,
) -> bytes:
    """A profile file like those the archive holds, with knobs for odd cases."""
    def text(value: str, width: int) -> np.ndarray:
        raw = value.encode().ljust(width, pad)[:width]
        return np.array([raw] * n_prof, dtype=f"S{width}").view("S1").reshape(n_prof, width)

    pres = np.array([[5.0 * (i + 1) + p for i in range(n_levels)] for p in range(n_prof)], dtype="f4")
    temp = np.array([[20.0 - i * 0.5 - p for i in range(n_levels)] for p in range(n_prof)], dtype="f4")
    psal = np.array([[35.0 + i * 0.01 for i in range(n_levels)] for p in range(n_prof)], dtype="f4")
    if temp_fill_at is not None and n_prof:
        temp[0, temp_fill_at] = 99999.0
    dims = [("DATE_TIME", 14), ("STRING8", 8), ("STRING32", 32), ("STRING64", 64),
            ("N_PROF", n_prof), ("N_LEVELS", n_levels)]
    variables = [
        ("DATE_UPDATE", "char", ("DATE_TIME",), np.frombuffer(date_update.encode(), dtype="S1")),
        ("PLATFORM_NUMBER", "char", ("N_PROF", "STRING8"), text(platform, 8)),
        ("PROJECT_NAME", "char", ("N_PROF", "STRING64"), text(project, 64)),
        ("CYCLE_NUMBER", "int", ("N_PROF",), np.arange(1, n_prof + 1)),
        ("DATA_MODE", "char", ("N_PROF",), np.array([b"D"] * n_prof, dtype="S1")),
        ("PLATFORM_TYPE", "char", ("N_PROF", "STRING32"), text("APEX", 32)),
        ("FLOAT_SERIAL_NO", "char", ("N_PROF", "STRING32"), text("SN1", 32)),
        ("JULD", "double", ("N_PROF",), np.full(n_prof, juld)),
        ("LATITUDE", "double", ("N_PROF",), np.full(n_prof, -18.032)),
        ("LONGITUDE", "double", ("N_PROF",), np.full(n_prof, 150.25)),
        ("CONFIG_MISSION_NUMBER", "int", ("N_PROF",), np.full(n_prof, 1)),
        ("PRES", "float", ("N_PROF", "N_LEVELS"), pres),
        ("TEMP", temp_type, ("N_PROF", "N_LEVELS"), temp),
        ("PSAL", "float", ("N_PROF", "N_LEVELS"), psal),
    ]
    variables = [v for v in variables if v[0] not in drop]
    return write(dims, variables, {"title": "test profile", "Conventions": "CF-1.6"}, version=version)
