"""The classic-format reader on literal bytes and on files from the test writer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from driftline.sources import cdf, netcdf
from tests import cdf_writer

# A 92-byte file: dimension dim = 5 and short vx(dim) = 3, 1, 4, 1, 5, laid out
# by hand from the format description.
LITERAL = bytes.fromhex(
    "43444601 00000000 0000000a 00000001 00000003 64696d00 00000005 00000000"
    "00000000 0000000b 00000001 00000002 76780000 00000001 00000000 00000000"
    "00000000 00000003 0000000c 00000050 00030001 00040001 00058001".replace(" ", "")
)


def test_literal_bytes_decode():
    header = cdf.parse_header(LITERAL)
    assert len(LITERAL) == 92
    assert header.dimensions == [("dim", 5)]
    var = header.variables["vx"]
    assert var.type_name == "short" and var.dims == ("dim",)
    assert cdf.read_variable(LITERAL, header, "vx").tolist() == [3, 1, 4, 1, 5]


@pytest.mark.parametrize("version", [1, 2])
def test_writer_round_trip(version):
    raw = cdf_writer.profile_file(n_prof=2, n_levels=4, version=version)
    header = cdf.parse_header(raw)
    assert header.version == version
    assert header.dim("N_PROF") == 2 and header.dim("N_LEVELS") == 4
    pres = cdf.read_variable(raw, header, "PRES")
    assert pres.shape == (2, 4) and pres.dtype == np.float32
    assert cdf.read_variable(raw, header, "PLATFORM_NUMBER").tolist() == ["2000001 ", "2000001 "]
    assert cdf.read_variable(raw, header, "DATE_UPDATE").item() == "20240101000000"
    assert header.attributes["Conventions"] == "CF-1.6"


def test_float_widens_exactly():
    raw = cdf_writer.profile_file()
    header = cdf.parse_header(raw)
    lat = cdf.read_variable(raw, header, "LATITUDE")
    assert lat[0] == -18.032
    pres = cdf.read_variable(raw, header, "PRES").astype(np.float64)
    assert pres[0, 0] == float(np.float32(5.0))


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"CDF\x01" + b"\x00" * 12,
        b"\x89HDF\r\n\x1a\n" + b"\x00" * 64,
        b"CDF\x05" + b"\x00" * 64,
    ],
)
def test_not_classic(content):
    with pytest.raises(cdf.NotClassicNetCDF):
        cdf.parse_header(content)


def test_truncated_file_is_rejected():
    raw = cdf_writer.profile_file(n_levels=50)
    cdf.parse_header(raw)
    with pytest.raises(cdf.NotClassicNetCDF):
        cdf.parse_header(raw[: len(raw) // 2])
    with pytest.raises(cdf.NotClassicNetCDF):
        cdf.parse_header(raw[:16])


@pytest.mark.parametrize("lone", [True, False])
def test_an_open_record_count_comes_from_the_length(lone):
    variables = [("t", "double", ("time",), np.array([1.5, 2.5, 3.5])), ("v", "short", ("time",), np.array([1, 2, 3]))]
    raw = cdf_writer.write([("time", 0)], variables[: 1 if lone else 2], numrecs=3)
    still_open = raw[:4] + b"\xff" * 4 + raw[8:]
    header = cdf.parse_header(still_open)
    assert header.dim("time") == 3
    assert cdf.read_variable(still_open, header, "t").tolist() == [1.5, 2.5, 3.5]
    # A last record that isn't whole doesn't count.
    cut = still_open[:-8]
    assert cdf.parse_header(cut).dim("time") == 2


def test_record_variables_interleave():
    raw = cdf_writer.write(
        [("time", 0), ("x", 2)],
        [
            ("t", "double", ("time",), np.array([1.5, 2.5, 3.5])),
            ("v", "short", ("time", "x"), np.array([[1, 2], [3, 4], [5, 6]])),
        ],
        numrecs=3,
    )
    header = cdf.parse_header(raw)
    assert cdf.read_variable(raw, header, "t").tolist() == [1.5, 2.5, 3.5]
    assert cdf.read_variable(raw, header, "v").tolist() == [[1, 2], [3, 4], [5, 6]]
    assert cdf.variable_shape(header, header.variables["v"]) == (3, 2)


def test_a_task_decodes_a_few_files_at_a_time():
    schema = pa.schema([("url", pa.string()), ("error", pa.string())])
    options = netcdf._Options([], True, False, False, False, {"url"}, schema)
    batch = pa.record_batch({"url": [str(i) for i in range(150)], "content": [b""] * 150})
    found = list(netcdf._decode_batches(iter([batch]), options))
    assert [b.num_rows for b in found] == [64, 64, 22]
    assert [u for b in found for u in b["url"].to_pylist()] == batch["url"].to_pylist()
