"""Reader for the NetCDF classic format (CDF-1 and CDF-2, 64-bit offsets).

This is the small per-file helper that the Spark decode jobs in
:mod:`driftline.sources.netcdf` run inside ``mapInArrow``: it turns the bytes of
one file into its header and into NumPy arrays of named variables. Everything
around it (which files, which variables, joining to index entries) is Spark.

Layout, from the public format description: ``CDF`` plus a version byte, the
record count, then lists of dimensions, global attributes and variables. Each
list is either ABSENT (two zero words) or a tag, a count and its elements.
Values are big-endian and every header element is padded to four bytes.
Variable data starts at the offset stored with the variable; variables along
the unlimited dimension are interleaved record by record.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass, field

import numpy as np

# NetCDF classic external types: code -> (name, big-endian dtype, size in bytes).
NC_TYPES = {
    1: ("byte", ">i1", 1),
    2: ("char", "S1", 1),
    3: ("short", ">i2", 2),
    4: ("int", ">i4", 4),
    5: ("float", ">f4", 4),
    6: ("double", ">f8", 8),
}

# Header list tags.
_TAG_DIMENSION = 0x0A
_TAG_VARIABLE = 0x0B
_TAG_ATTRIBUTE = 0x0C
_STREAMING = 0xFFFFFFFF


class NotClassicNetCDF(ValueError):
    """Raised when bytes are not a complete, well-formed classic file."""


@dataclass
class Variable:
    name: str
    dim_ids: tuple[int, ...]
    dims: tuple[str, ...]
    shape: tuple[int, ...]
    type_code: int
    attributes: dict[str, object]
    vsize: int
    begin: int
    is_record: bool

    @property
    def type_name(self) -> str:
        return NC_TYPES[self.type_code][0]


@dataclass
class Header:
    version: int
    numrecs: int
    dimensions: list[tuple[str, int]]
    attributes: dict[str, object]
    variables: dict[str, Variable] = field(default_factory=dict)
    record_size: int = 0

    def dim(self, name: str) -> int | None:
        for dim_name, length in self.dimensions:
            if dim_name == name:
                return length or self.numrecs  # only the record dimension has length 0
        return None


def _pad4(n: int) -> int:
    return (n + 3) & ~3


_U32 = struct.Struct(">I")
_U32X2 = struct.Struct(">II")
_U64 = struct.Struct(">Q")


def parse_header(buf: bytes, variable_attributes: bool = False) -> Header:
    """Parse the header of a classic file and check that all data is present.

    Variable attributes are skipped unless ``variable_attributes`` is set."""
    try:
        return _parse_header(buf, variable_attributes)
    except (struct.error, IndexError) as err:
        raise NotClassicNetCDF("header runs past the end of the content") from err


def _parse_header(buf: bytes, variable_attributes: bool) -> Header:
    size = len(buf)
    if size < 8 or buf[:3] != b"CDF" or buf[3] not in (1, 2):
        raise NotClassicNetCDF("not a NetCDF classic file")
    version = buf[3]
    u32 = _U32.unpack_from
    pair = _U32X2.unpack_from
    pos = 4

    def name_at(at: int) -> tuple[str, int]:
        (n,) = u32(buf, at)
        start = at + 4
        if start + n > size:
            raise NotClassicNetCDF("header runs past the end of the content")
        return buf[start : start + n].decode("utf-8", errors="replace"), start + ((n + 3) & ~3)

    def list_count(at: int, tag: int) -> tuple[int, int]:
        found, count = pair(buf, at)
        if found == 0:
            if count != 0:
                raise NotClassicNetCDF("malformed ABSENT list")
            return 0, at + 8
        if found != tag:
            raise NotClassicNetCDF(f"expected list tag {tag}, got {found}")
        return count, at + 8

    def attributes_at(at: int, keep: bool) -> tuple[dict[str, object], int]:
        count, at = list_count(at, _TAG_ATTRIBUTE)
        out: dict[str, object] = {}
        for _ in range(count):
            attr, at = name_at(at)
            type_code, n = pair(buf, at)
            at += 8
            if type_code not in NC_TYPES:
                raise NotClassicNetCDF(f"unknown type code {type_code}")
            _, dtype, width = NC_TYPES[type_code]
            nbytes = width * n
            if at + nbytes > size:
                raise NotClassicNetCDF("header runs past the end of the content")
            if keep:
                raw = buf[at : at + nbytes]
                if type_code == 2:
                    out[attr] = raw.rstrip(b"\x00").decode("utf-8", errors="replace")
                else:
                    out[attr] = np.frombuffer(raw, dtype=dtype).astype(dtype[1:])
            at += (nbytes + 3) & ~3
        return out, at

    (numrecs,) = u32(buf, pos)
    pos += 4
    count, pos = list_count(pos, _TAG_DIMENSION)
    dimensions = []
    for _ in range(count):
        dim_name, pos = name_at(pos)
        (length,) = u32(buf, pos)
        pos += 4
        dimensions.append((dim_name, length))
    attributes, pos = attributes_at(pos, True)

    n_dims = len(dimensions)
    record_dim = next((i for i, (_, n) in enumerate(dimensions) if n == 0), None)
    offset = _U64.unpack_from if version == 2 else u32
    offset_size = 8 if version == 2 else 4
    variables: dict[str, Variable] = {}
    count, pos = list_count(pos, _TAG_VARIABLE)
    for _ in range(count):
        var_name, pos = name_at(pos)
        (ndims,) = u32(buf, pos)
        pos += 4
        dim_ids = struct.unpack_from(f">{ndims}I", buf, pos)
        pos += 4 * ndims
        for d in dim_ids:
            if d >= n_dims:
                raise NotClassicNetCDF(f"variable {var_name} names an unknown dimension")
        var_attrs, pos = attributes_at(pos, variable_attributes)
        type_code, vsize = pair(buf, pos)
        pos += 8
        if type_code not in NC_TYPES:
            raise NotClassicNetCDF(f"variable {var_name} has unknown type {type_code}")
        (begin,) = offset(buf, pos)
        pos += offset_size
        variables[var_name] = Variable(
            name=var_name,
            dim_ids=dim_ids,
            dims=tuple(dimensions[d][0] for d in dim_ids),
            shape=tuple(dimensions[d][1] for d in dim_ids),
            type_code=type_code,
            attributes=var_attrs,
            vsize=vsize,
            begin=begin,
            is_record=bool(dim_ids) and dim_ids[0] == record_dim,
        )

    header = Header(version, numrecs, dimensions, attributes, variables)
    record_vars = [v for v in variables.values() if v.is_record]
    if len(record_vars) == 1:
        # A lone record variable is stored without padding.
        only = record_vars[0]
        header.record_size = _element_count(only.shape[1:]) * NC_TYPES[only.type_code][2]
    else:
        header.record_size = sum(_pad4(_slab_bytes(v)) for v in record_vars)
    if numrecs == _STREAMING:
        header.numrecs = _records_in(record_vars, header.record_size, size)
    _check_extent(header, size)
    return header


def _records_in(record_vars: list[Variable], record_size: int, length: int) -> int:
    """Whole records in a file whose writer left the record count open."""
    if not record_size:
        return 0
    return max(0, min((length - v.begin - _slab_bytes(v)) // record_size + 1 for v in record_vars))


def _element_count(shape: tuple[int, ...]) -> int:
    n = 1
    for s in shape:
        n *= s
    return n


def _slab_bytes(var: Variable) -> int:
    """Bytes of one variable per record, or in total for a fixed-size variable."""
    dims = var.shape[1:] if var.is_record else var.shape
    return _element_count(dims) * NC_TYPES[var.type_code][2]


def _check_extent(header: Header, length: int) -> None:
    for var in header.variables.values():
        if var.is_record:
            if header.numrecs == 0:
                continue
            end = var.begin + (header.numrecs - 1) * header.record_size + _slab_bytes(var)
        else:
            end = var.begin + _slab_bytes(var)
        if var.begin < 0 or end > length:
            raise NotClassicNetCDF(f"data of {var.name} lies past the end of the content")


def variable_shape(header: Header, var: Variable) -> tuple[int, ...]:
    """The variable's shape, with the record dimension set to the record count."""
    if var.is_record:
        return (header.numrecs,) + var.shape[1:]
    return var.shape


def read_variable(buf: bytes, header: Header, name: str) -> np.ndarray:
    """All values of one variable as a NumPy array in native byte order.

    Char variables come back as an object array of text with the innermost
    dimension joined, so a (N_PROF, STRING8) variable gives N_PROF strings.
    Padding (blanks or NULs) is kept; callers trim it as a column expression.
    """
    var = header.variables[name]
    _, dtype, size = NC_TYPES[var.type_code]
    shape = variable_shape(header, var)
    if var.is_record:
        slab = _slab_bytes(var)
        parts = [
            buf[var.begin + r * header.record_size : var.begin + r * header.record_size + slab]
            for r in range(header.numrecs)
        ]
        raw = b"".join(parts)
    else:
        raw = buf[var.begin : var.begin + _element_count(shape) * size]
    if var.type_code == 2:
        if not shape:
            return np.array(decode_text(raw), dtype=object)
        width = shape[-1]
        outer = shape[:-1]
        n_rows = _element_count(outer)
        out = np.empty(n_rows, dtype=object)
        out[:] = [decode_text(raw[i * width : (i + 1) * width]) for i in range(n_rows)]
        return out.reshape(outer)
    return np.frombuffer(raw, dtype=dtype).astype(dtype[1:]).reshape(shape)


def decode_text(value: bytes) -> str:
    """Bytes of a char row as text; padding is kept for the caller to trim."""
    return value.decode("utf-8", errors="replace")
