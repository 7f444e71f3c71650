"""A plain-Python reader and writer of bare Avro datums, to check the Spark codec.

It follows the Avro specification directly, one byte at a time, and shares
no code with the library.
"""

from __future__ import annotations

import struct


class Corrupt(Exception):
    pass


def _read_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise Corrupt("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            bits = 32 if max_bytes == 5 else 64
            acc &= (1 << bits) - 1
            value = (acc >> 1) ^ -(acc & 1)
            return value, pos
    raise Corrupt("varint too long")


def decode(buf: bytes | None, kinds: list[str]):
    """Decode one datum of a flat record with field ``kinds``; None for null input."""
    if buf is None:
        return None
    pos = 0
    out = []
    for kind in kinds:
        if kind == "int":
            v, pos = _read_varint(buf, pos, 5)
        elif kind == "long":
            v, pos = _read_varint(buf, pos, 10)
        elif kind == "double":
            if pos + 8 > len(buf):
                raise Corrupt("truncated double")
            (v,) = struct.unpack("<d", buf[pos : pos + 8])
            pos += 8
        elif kind == "string":
            n, pos = _read_varint(buf, pos, 10)
            if n < 0 or pos + n > len(buf):
                raise Corrupt("bad string length")
            try:
                v = buf[pos : pos + n].decode("utf-8")
            except UnicodeDecodeError as e:
                raise Corrupt("bad utf-8") from e
            pos += n
        else:
            raise ValueError(kind)
        out.append(v)
    if pos != len(buf):
        raise Corrupt("trailing bytes")
    return tuple(out)


def try_decode(buf, kinds):
    try:
        return decode(buf, kinds)
    except Corrupt:
        return None


def _write_varint(z: int) -> bytes:
    out = bytearray()
    while True:
        if z < 0x80:
            out.append(z)
            return bytes(out)
        out.append((z & 0x7F) | 0x80)
        z >>= 7


def encode(values, kinds) -> bytes:
    out = bytearray()
    for v, kind in zip(values, kinds):
        if kind in ("int", "long"):
            bits = 32 if kind == "int" else 64
            z = ((v << 1) ^ (v >> (bits - 1))) & ((1 << bits) - 1)
            out += _write_varint(z)
        elif kind == "double":
            out += struct.pack("<d", v)
        else:
            data = v.encode("utf-8")
            out += _write_varint(len(data) << 1)
            out += data
    return bytes(out)


ORDER_KINDS = ["int", "int", "double", "string"]
