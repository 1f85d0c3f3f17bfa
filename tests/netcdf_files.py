"""A minimal classic NetCDF writer used to make test files (made-up grids)."""

import struct

import numpy as np

CODES = {np.dtype(">i2"): 3, np.dtype(">f8"): 6, np.dtype(">f4"): 5}


def _pad(b):
    return b + b"\0" * ((4 - len(b) % 4) % 4)


def _name(s):
    b = s.encode()
    return struct.pack(">i", len(b)) + _pad(b)


def _attrs(attrs):
    if not attrs:
        return struct.pack(">ii", 0, 0)
    out = struct.pack(">ii", 12, len(attrs))
    for k, v in attrs.items():
        if isinstance(v, str):
            out += _name(k) + struct.pack(">ii", 2, len(v.encode())) + _pad(v.encode())
        else:
            a = np.atleast_1d(v)
            a = a.astype(a.dtype.newbyteorder(">"))
            out += _name(k) + struct.pack(">ii", CODES[a.dtype], a.size) + _pad(a.tobytes())
    return out


def write(path, dims, variables, numrecs=0):
    """dims: [(name, size)] (size 0 = record axis); variables: [(name, dimids, attrs, array)]."""
    record = [v for v in variables if v[1] and dims[v[1][0]][1] == 0]

    def header(begins):
        h = b"CDF\x01" + struct.pack(">i", numrecs)
        h += struct.pack(">ii", 10, len(dims)) + b"".join(_name(n) + struct.pack(">i", s) for n, s in dims)
        h += struct.pack(">ii", 0, 0) + struct.pack(">ii", 11, len(variables))
        for (name, dimids, attrs, arr), b in zip(variables, begins):
            per = arr[0].nbytes if (name, dimids, attrs, arr) in record else arr.nbytes
            h += _name(name) + struct.pack(">i", len(dimids)) + b"".join(struct.pack(">i", d) for d in dimids)
            h += _attrs(attrs) + struct.pack(">iii", CODES[arr.dtype], per + (4 - per % 4) % 4, b)
        return h

    fixed = [v for v in variables if v not in record]
    size = len(header([0] * len(variables)))
    begins, pos = {}, size
    for v in fixed:
        begins[v[0]] = pos
        pos += len(_pad(v[3].tobytes()))
    rec_size = sum(len(_pad(v[3][0].tobytes())) for v in record) if len(record) != 1 else record[0][3][0].nbytes
    for v in record:
        begins[v[0]] = pos
        pos += len(_pad(v[3][0].tobytes())) if len(record) != 1 else v[3][0].nbytes
    out = header([begins[v[0]] for v in variables])
    for v in fixed:
        out += _pad(v[3].tobytes())
    for i in range(numrecs):
        for v in record:
            out += v[3][i:i + 1].tobytes() if len(record) == 1 else _pad(v[3][i:i + 1].tobytes())
    with open(path, "wb") as f:
        f.write(out)
    return rec_size
