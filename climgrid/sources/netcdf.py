"""Decode classic-format NetCDF grids on the executors.

Files are never shipped to the driver or through the shuffle as bytes: the
job first turns the list of paths into one task per (file, time step), each
task opens its file through ``pyarrow.fs`` (local, HDFS, S3 or GCS paths)
and reads only the byte ranges of its time step's slab, unpacks it with NumPy
and returns Arrow batches of (coordinates, date, variables) rows.

Only the classic layouts are read (CDF-1 and the 64-bit-offset CDF-2), with
fixed or record (unlimited) time axes; anything else fails with a clear error
naming the file.
"""

from __future__ import annotations

import datetime as dt
import re
import struct
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.session import filesystem as climgrid_filesystem
from climgrid.session import ship_code

# Classic-format type codes and their big-endian NumPy types.
NC_TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
NC_DIMENSION, NC_VARIABLE, NC_ATTRIBUTE = 10, 11, 12


class NetCDFError(ValueError):
    """A file that is not a readable classic NetCDF grid."""


@dataclass
class Variable:
    name: str
    dims: list[int]
    attrs: dict
    dtype: str
    vsize: int
    begin: int


@dataclass
class Header:
    numrecs: int
    dims: list[tuple[str, int]]
    attrs: dict
    variables: dict[str, Variable] = field(default_factory=dict)
    record_size: int = 0

    def shape(self, var: Variable) -> list[int]:
        return [self.numrecs if self.dims[d][1] == 0 else self.dims[d][1] for d in var.dims]

    def is_record(self, var: Variable) -> bool:
        return bool(var.dims) and self.dims[var.dims[0]][1] == 0


class _Reader:
    def __init__(self, buf: bytes, path: str):
        self.buf, self.pos, self.path = buf, 0, path

    def take(self, n: int) -> bytes:
        if self.pos + n > len(self.buf):
            raise NetCDFError(f"{self.path}: header ends early")
        out = self.buf[self.pos:self.pos + n]
        self.pos += n
        return out

    def int32(self) -> int:
        return struct.unpack(">i", self.take(4))[0]

    def offset(self, wide: bool) -> int:
        return struct.unpack(">q" if wide else ">i", self.take(8 if wide else 4))[0]

    def name(self) -> str:
        n = self.int32()
        s = self.take(n).decode("utf-8")
        self.take((4 - n % 4) % 4)
        return s

    def values(self, nc_type: int, n: int):
        if nc_type not in NC_TYPES:
            raise NetCDFError(f"{self.path}: unsupported type code {nc_type}")
        size = np.dtype(NC_TYPES[nc_type]).itemsize * n
        raw = self.take(size)
        self.take((4 - size % 4) % 4)
        if nc_type == 2:
            return raw.decode("utf-8", "replace").rstrip("\x00")
        arr = np.frombuffer(raw, NC_TYPES[nc_type])
        return arr[0].item() if n == 1 else arr

    def attrs(self) -> dict:
        tag, n = self.int32(), self.int32()
        if tag not in (0, NC_ATTRIBUTE):
            raise NetCDFError(f"{self.path}: bad attribute list")
        out = {}
        for _ in range(n):
            name = self.name()
            nc_type, count = self.int32(), self.int32()
            out[name] = self.values(nc_type, count)
        return out


def parse_header(buf: bytes, path: str = "<buffer>") -> Header:
    """Parse a classic NetCDF header from the first bytes of a file."""
    if len(buf) < 4 or buf[:3] != b"CDF" or buf[3] not in (1, 2):
        raise NetCDFError(f"{path}: not a classic NetCDF file")
    wide = buf[3] == 2
    r = _Reader(buf, path)
    r.take(4)
    numrecs = r.int32()
    tag, n = r.int32(), r.int32()
    if tag not in (0, NC_DIMENSION):
        raise NetCDFError(f"{path}: bad dimension list")
    dims = [(r.name(), r.int32()) for _ in range(n)]
    head = Header(numrecs, dims, r.attrs())
    tag, n = r.int32(), r.int32()
    if tag not in (0, NC_VARIABLE):
        raise NetCDFError(f"{path}: bad variable list")
    for _ in range(n):
        name = r.name()
        ndims = r.int32()
        dimids = [r.int32() for _ in range(ndims)]
        attrs = r.attrs()
        nc_type, vsize = r.int32(), r.int32()
        if nc_type not in NC_TYPES:
            raise NetCDFError(f"{path}: unsupported type code {nc_type}")
        head.variables[name] = Variable(name, dimids, attrs, NC_TYPES[nc_type], vsize, r.offset(wide))
    records = [v for v in head.variables.values() if head.is_record(v)]
    head.record_size = (sum(v.vsize for v in records) if len(records) != 1
                        else int(np.prod(head.shape(records[0])[1:], dtype=np.int64))
                        * np.dtype(records[0].dtype).itemsize)
    return head


class GridFile:
    """Random-access reads of one classic NetCDF file."""

    HEADER_BYTES = 1 << 16

    def __init__(self, path: str):
        self.path = path
        try:
            filesystem, inner = climgrid_filesystem(path)
            self.handle = filesystem.open_input_file(inner)
        except Exception as exc:
            raise NetCDFError(f"{path}: cannot open ({exc})") from exc
        size = self.handle.size()
        n = min(size, self.HEADER_BYTES)
        while True:
            try:
                self.header = parse_header(self.handle.read_at(n, 0), path)
                break
            except NetCDFError:
                if n >= size:
                    raise
                n = min(size, n * 4)

    def close(self) -> None:
        self.handle.close()

    def read(self, name: str, index: int | None = None, second: int | None = None) -> np.ndarray:
        """A whole variable, or its slab at ``index`` along the first axis (and ``second`` along the next)."""
        h = self.header
        if name not in h.variables:
            raise NetCDFError(f"{self.path}: no variable {name!r}")
        var = h.variables[name]
        shape = h.shape(var)
        item = np.dtype(var.dtype).itemsize
        if index is None:
            if h.is_record(var):
                return np.stack([self.read(name, i) for i in range(shape[0])]) if shape[0] else np.zeros(shape)
            count = int(np.prod(shape, dtype=np.int64))
            return np.frombuffer(self.handle.read_at(count * item, var.begin), var.dtype).reshape(shape)
        inner = shape[1:]
        count = int(np.prod(inner, dtype=np.int64))
        start = var.begin + index * (h.record_size if h.is_record(var) else count * item)
        if second is not None:
            inner = inner[1:]
            count = int(np.prod(inner, dtype=np.int64))
            start += second * count * item
        data = self.handle.read_at(count * item, start)
        if len(data) != count * item:
            raise NetCDFError(f"{self.path}: data of {name!r} ends early")
        return np.frombuffer(data, var.dtype).reshape(inner)


_UNITS = re.compile(r"^\s*(\w+)\s+since\s+(\d{4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}:\d{2}(?::\d{2}(?:\.\d*)?)?))?")
_STEP = {"days": 86400.0, "day": 86400.0, "hours": 3600.0, "hour": 3600.0, "minutes": 60.0,
         "minute": 60.0, "seconds": 1.0, "second": 1.0}


def decode_times(values: np.ndarray, units: str) -> list[dt.date]:
    """CF time values ('<unit> since <date>') to calendar dates."""
    m = _UNITS.match(units or "")
    if not m or m.group(1).lower() not in _STEP:
        raise NetCDFError(f"unsupported time units {units!r}")
    epoch = dt.datetime(*map(int, m.group(2).split("-")))
    if m.group(3):
        hh, mm, *rest = m.group(3).split(":")
        epoch = epoch.replace(hour=int(hh), minute=int(mm), second=int(float(rest[0])) if rest else 0)
    step = _STEP[m.group(1).lower()]
    return [(epoch + dt.timedelta(seconds=float(v) * step)).date() for v in np.atleast_1d(values)]


def unpacked(raw: np.ndarray, attrs: dict) -> np.ndarray:
    """Apply fill/missing values, then scale_factor and add_offset; missing becomes NaN."""
    missing = np.zeros(raw.shape, dtype=bool)
    for key in ("_FillValue", "missing_value"):
        if key in attrs:
            missing |= raw == np.asarray(attrs[key]).astype(raw.dtype)
    out = raw.astype("float64")
    if "scale_factor" in attrs:
        out = out * float(np.asarray(attrs["scale_factor"]).ravel()[0])
    if "add_offset" in attrs:
        out = out + float(np.asarray(attrs["add_offset"]).ravel()[0])
    out[missing] = np.nan
    return out


def _slabs(paths: pd.Series, axes: Sequence[str], variables: Sequence[str]) -> pd.DataFrame:
    """(path, step, level) of every horizontal field; level is -1 in a file without levels."""
    rows = []
    for path in paths:
        f = GridFile(path)
        try:
            if absent := [v for v in ("time", *axes, *variables) if v not in f.header.variables]:
                raise NetCDFError(f"{path}: no variable {', '.join(absent)}")
            n = f.header.shape(f.header.variables["time"])[0]
            levels = range(f.header.shape(f.header.variables[axes[0]])[0]) if len(axes) > 2 else [-1]
        finally:
            f.close()
        rows += [(path, i, level) for i in range(n) for level in levels]
    return pd.DataFrame(rows, columns=["path", "step", "level"])


def _decode(batches, axes: Sequence[str], variables: Sequence[str]):
    import pyarrow as pa
    for batch in batches:
        for path, step, level in zip(*(batch.column(c).to_pylist() for c in ("path", "step", "level"))):
            f = GridFile(path)
            try:
                coords = [f.read(a).astype("float64") for a in axes]
                if level >= 0:
                    coords[0] = coords[0][level:level + 1]
                tvar = f.header.variables["time"]
                when = decode_times(np.asarray([f.read("time")[int(step)]]), tvar.attrs.get("units", ""))[0]
                mesh = np.meshgrid(*coords, indexing="ij")
                cols = {a: m.ravel() for a, m in zip(axes, mesh)}
                n = mesh[0].size
                cols["date"] = np.full(n, np.datetime64(when, "D"))
                for v in variables:
                    slab = f.read(v, int(step), int(level) if level >= 0 else None)
                    cols[v] = unpacked(slab, f.header.variables[v].attrs).ravel()
            finally:
                f.close()
            arrays = [pa.array(cols[c], from_pandas=True) for c in (*axes, "date", *variables)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*axes, "date", *variables])


def ingest_grids(spark: SparkSession, paths: Sequence[str], axes: Sequence[str],
                 variables: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Decode gridded files into rows (axes..., date, variables...); NaN and fill become NULL.

    Headers are read in parallel to list the work items, one per file, time step
    and level, which are then spread round-robin over ``tasks`` partitions. A file
    without a ``time`` axis or one of the variables stops the job with its name.
    """
    ship_code()
    sc = spark.sparkContext
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    files = files.repartition(max(1, min(len(paths), sc.defaultParallelism)))
    steps = files.mapInPandas(lambda it: (_slabs(pdf["path"], axes, variables) for pdf in it),
                              "path string, step int, level int")
    steps = steps.repartition(tasks or sc.defaultParallelism)
    schema = ", ".join([f"{a} double" for a in axes] + ["date date"] + [f"{v} double" for v in variables])
    rows = steps.mapInArrow(lambda it: _decode(it, axes, variables), schema)
    return rows.select(*axes, "date", *[F.nanvl(F.col(v), F.lit(None)).alias(v) for v in variables])


def ingest_surface(spark: SparkSession, paths: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Monthly single-level grid files (time, latitude, longitude) to rows per cell and month."""
    return ingest_grids(spark, paths, ("latitude", "longitude"), variables)


def ingest_pressure(spark: SparkSession, paths: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Monthly pressure-level grid files (time, level, latitude, longitude) to rows per level, cell, month."""
    return ingest_grids(spark, paths, ("level", "latitude", "longitude"), variables)
