"""Vectorized bare-datum codec: whole Arrow batches at a time, field by field.

Same rules and results as the per-row codec in :mod:`tableload.functions.avro`
(which stays the readable statement of them), but each step runs over all
rows of a batch with numpy: a variable-length integer is read or written one
byte position at a time for every row still in progress, strings are cut out
of (or copied into) the payload buffer with one gather or scatter, and
doubles are eight-byte views.  Python work per batch is a few dozen numpy
calls, not a loop over rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OK, NULL, MALFORMED, TRUNCATED = 0, 1, 2, 3
PROBLEMS = {NULL: "null", MALFORMED: "malformed", TRUNCATED: "truncated"}

_U64 = np.uint64


def _binary_parts(arr: pa.Array):
    arr = arr.cast(pa.large_binary())
    _, offsets_buf, data_buf = arr.buffers()
    offsets = np.frombuffer(offsets_buf, dtype=np.int64, count=len(arr) + 1, offset=arr.offset * 8)
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    valid = ~arr.is_null().to_numpy(zero_copy_only=False)
    return offsets, data, valid


# ---------------------------------------------------------------- decoding


def _read_varint(data, pos, end, active, status, max_bytes, bits):
    """Read one zigzag integer at ``pos`` for ``active`` rows; returns (values, new positions)."""
    n = len(pos)
    raw = np.zeros(n, _U64)
    done = ~active
    new_pos = pos.copy()
    for k in range(max_bytes):
        need = ~done
        if not need.any():
            break
        idx = pos + k
        cut = need & (idx >= end)
        status[cut] = TRUNCATED
        done |= cut
        need &= ~cut
        rows = np.flatnonzero(need)
        if rows.size == 0:
            break
        b = data[idx[rows]].astype(_U64)
        raw[rows] |= (b & _U64(0x7F)) << _U64(7 * k)
        finished = rows[(b & _U64(0x80)) == 0]
        new_pos[finished] = pos[finished] + k + 1
        done[finished] = True
    status[~done] = MALFORMED
    if bits == 32:
        raw &= _U64(0xFFFFFFFF)
    values = (raw >> _U64(1)).astype(np.int64) ^ -(raw & _U64(1)).astype(np.int64)
    return values, new_pos


def decode_batch(payloads: pa.Array, record):
    """Decode a binary array of datums: (one Arrow array per field, problem strings, trailing flags)."""
    offsets, data, valid = _binary_parts(payloads)
    n = len(payloads)
    pos = offsets[:-1].copy()
    end = offsets[1:]
    status = np.where(valid, OK, NULL).astype(np.int8)
    fields = []
    for f in record.fields:
        active = status == OK
        present = active.copy()
        if f.nullable:
            branch, after = _read_varint(data, pos, end, active, status, 10, 64)
            active = status == OK
            bad = active & (branch != 0) & (branch != 1)
            status[bad] = MALFORMED
            active &= ~bad
            pos = np.where(active, after, pos)
            present = active & (branch != f.null_branch)
        if f.kind in ("int", "long"):
            bits = 32 if f.kind == "int" else 64
            values, after = _read_varint(data, pos, end, present, status, 5 if bits == 32 else 10, bits)
            present &= status == OK
            pos = np.where(present, after, pos)
            fields.append(("num", f, values.astype(np.int32 if bits == 32 else np.int64), present))
        elif f.kind == "double":
            cut = present & (pos + 8 > end)
            status[cut] = TRUNCATED
            present &= ~cut
            rows = np.flatnonzero(present)
            values = np.zeros(n, np.float64)
            if rows.size:
                raw = data[pos[rows][:, None] + np.arange(8)]
                values[rows] = np.ascontiguousarray(raw).view("<f8").ravel()
            pos = np.where(present, pos + 8, pos)
            fields.append(("num", f, values, present))
        else:
            length, after = _read_varint(data, pos, end, present, status, 10, 64)
            present &= status == OK
            negative = present & (length < 0)
            status[negative] = MALFORMED
            present &= ~negative
            cut = present & (length > end - after)
            status[cut] = TRUNCATED
            present &= ~cut
            sizes = np.where(present, length, 0)
            out_offsets = np.zeros(n + 1, np.int64)
            np.cumsum(sizes, out=out_offsets[1:])
            total = int(out_offsets[-1])
            if total:
                rel = np.arange(total, dtype=np.int64) - np.repeat(out_offsets[:-1], sizes)
                chunk = data[np.repeat(after, sizes) + rel]
            else:
                chunk = np.zeros(0, np.uint8)
            binary = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), n, [None, pa.py_buffer(out_offsets), pa.py_buffer(chunk.tobytes())]
            )
            try:
                text = binary.cast(pa.large_string())
            except (pa.ArrowInvalid, UnicodeDecodeError):
                text, bad_rows = _text_with_invalid_rows(binary, present)
                status[bad_rows] = MALFORMED
                present[bad_rows] = False
            pos = np.where(present, after + length, pos)
            fields.append(("str", f, text, present))
    ok = status == OK
    arrays = []
    for kind, f, values, present in fields:
        keep = ok & present
        if kind == "num":
            arrays.append(pa.array(values, mask=~keep))
        else:
            arrays.append(pc.if_else(pa.array(keep), values, pa.scalar(None, pa.large_string())).cast(pa.string()))
    names = pa.array([None, PROBLEMS[NULL], PROBLEMS[MALFORMED], PROBLEMS[TRUNCATED]], pa.string())
    problems = names.take(pa.array(status.astype(np.int64)))
    trailing = pa.array(ok & (pos < end))
    return arrays, problems, trailing


def _text_with_invalid_rows(binary: pa.Array, present: np.ndarray):
    """Split out rows whose bytes are not UTF-8 (rare): text with those rows blanked, and their indices."""
    bad = []
    values = binary.to_pylist()
    for i in np.flatnonzero(present):
        try:
            values[i].decode("utf-8")
        except UnicodeDecodeError:
            bad.append(i)
            values[i] = b""
    fixed = pa.array(values, pa.large_binary()).cast(pa.large_string())
    return fixed, np.array(bad, dtype=np.int64)


# ---------------------------------------------------------------- encoding


def _zigzag(values: np.ndarray, bits: int) -> np.ndarray:
    v = values.astype(np.int64)
    zz = ((v << 1) ^ (v >> (bits - 1))).view(_U64)
    if bits == 32:
        zz &= _U64(0xFFFFFFFF)
    return zz


def _varint_sizes(zz: np.ndarray) -> np.ndarray:
    sizes = np.ones(len(zz), np.int64)
    rest = zz >> _U64(7)
    while rest.any():
        sizes += rest > 0
        rest >>= _U64(7)
    return sizes


def _write_varint(out: np.ndarray, starts: np.ndarray, zz: np.ndarray, sizes: np.ndarray) -> None:
    for k in range(int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > k)
        byte = (zz[rows] >> _U64(7 * k)) & _U64(0x7F)
        byte |= np.where(sizes[rows] - 1 > k, _U64(0x80), _U64(0))
        out[starts[rows] + k] = byte.astype(np.uint8)


def encode_batch(columns: list[pa.Array], record) -> pa.Array:
    """Encode one record per row (one Arrow array per field, in field order) as a binary array of datums."""
    n = len(columns[0]) if columns else 0
    parts = []  # (sizes, writer)
    for f, col in zip(record.fields, columns):
        nulls = col.is_null().to_numpy(zero_copy_only=False)
        if f.nullable:
            branch = np.where(nulls, f.null_branch, 1 - f.null_branch)
            zz = _zigzag(branch, 64)
            parts.append((_varint_sizes(zz), ("varint", zz)))
            present = ~nulls
        else:
            if nulls.any():
                raise ValueError(f"field {f.name!r} is required but null")
            present = np.ones(n, bool)
        if f.kind in ("int", "long"):
            bits = 32 if f.kind == "int" else 64
            values = col.fill_null(0).to_numpy(zero_copy_only=False)
            zz = _zigzag(values, bits)
            sizes = np.where(present, _varint_sizes(zz), 0)
            parts.append((sizes, ("varint", zz)))
        elif f.kind == "double":
            values = col.fill_null(0.0).to_numpy(zero_copy_only=False).astype("<f8")
            parts.append((np.where(present, 8, 0), ("double", values)))
        else:
            text = col.cast(pa.large_string())
            _, off_buf, data_buf = text.buffers()
            src_off = np.frombuffer(off_buf, dtype=np.int64, count=n + 1, offset=text.offset * 8)
            src = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
            lengths = np.where(present, np.diff(src_off), 0)
            zz = _zigzag(lengths, 64)
            parts.append((np.where(present, _varint_sizes(zz), 0), ("varint", zz)))
            parts.append((lengths, ("bytes", (src_off, src))))
    total_sizes = np.zeros(n, np.int64)
    for sizes, _ in parts:
        total_sizes += sizes
    row_off = np.zeros(n + 1, np.int64)
    np.cumsum(total_sizes, out=row_off[1:])
    out = np.zeros(int(row_off[-1]), np.uint8)
    cursor = row_off[:-1].copy()
    for sizes, (kind, payload) in parts:
        if kind == "varint":
            _write_varint(out, cursor, payload, sizes)
        elif kind == "double":
            rows = np.flatnonzero(sizes > 0)
            if rows.size:
                out[cursor[rows][:, None] + np.arange(8)] = payload[rows].view(np.uint8).reshape(-1, 8)
        else:
            src_off, src = payload
            total = int(sizes.sum())
            if total:
                seg = np.zeros(n + 1, np.int64)
                np.cumsum(sizes, out=seg[1:])
                rel = np.arange(total, dtype=np.int64) - np.repeat(seg[:-1], sizes)
                out[np.repeat(cursor, sizes) + rel] = src[np.repeat(src_off[:-1], sizes) + rel]
        cursor += sizes
    result = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), n, [None, pa.py_buffer(row_off), pa.py_buffer(out.tobytes())]
    )
    return result.cast(pa.binary())
