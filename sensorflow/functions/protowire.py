"""Proto3 wire format for sensor messages, per row.

Messages (our names for the two declared layouts)::

    message SensorReading  { string project_guid = 1; string data_id = 2;
                             string timestamp = 3; map<string, double> doubles = 4; }
    message SensorFeatures { string project_guid = 1; string data_id = 2;
                             string timestamp = 3; map<string, double> features = 4; }

Without Spark's protobuf connector these helpers decode and encode one
message; :mod:`sensorflow.operators.proto` runs them over Arrow batches.
Decoding follows proto3: absent strings read as empty, unknown fields are
skipped, a repeated map key keeps the later entry, and malformed input
(bad varints, lengths past the end, invalid UTF-8) is an error.
"""

from __future__ import annotations

import struct

_DOUBLE = struct.Struct("<d")


class WireError(ValueError):
    """The payload is not a well-formed message."""


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= len(buf):
            raise WireError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7
        if shift >= 64:
            raise WireError("varint too long")


def _skip(buf: bytes, pos: int, wire: int) -> int:
    if wire == 0:
        return _varint(buf, pos)[1]
    if wire == 1:
        pos += 8
    elif wire == 5:
        pos += 4
    elif wire == 2:
        length, pos = _varint(buf, pos)
        pos += length
    else:
        raise WireError(f"unsupported wire type {wire}")
    if pos > len(buf):
        raise WireError("truncated field")
    return pos


def _fields(buf: bytes):
    pos = 0
    while pos < len(buf):
        key, pos = _varint(buf, pos)
        number, wire = key >> 3, key & 7
        if number == 0:
            raise WireError("field number 0")
        if wire == 2:
            length, start = _varint(buf, pos)
            end = start + length
            if end > len(buf):
                raise WireError("length past end")
            yield number, wire, buf[start:end]
            pos = end
        elif wire == 1:
            if pos + 8 > len(buf):
                raise WireError("truncated fixed64")
            yield number, wire, buf[pos:pos + 8]
            pos += 8
        else:
            pos = _skip(buf, pos, wire)


def _text(raw: bytes) -> str:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise WireError("invalid UTF-8") from exc


def decode_message(buf: bytes) -> tuple[str, str, str, dict[str, float]]:
    """``(project_guid, data_id, timestamp, map)`` of one message."""
    strings = ["", "", ""]
    entries: dict[str, float] = {}
    for number, wire, raw in _fields(buf):
        if number in (1, 2, 3) and wire == 2:
            strings[number - 1] = _text(raw)
        elif number == 4 and wire == 2:
            key, value = "", 0.0
            for n2, w2, r2 in _fields(raw):
                if n2 == 1 and w2 == 2:
                    key = _text(r2)
                elif n2 == 2 and w2 == 1:
                    value = _DOUBLE.unpack(r2)[0]
            entries[key] = value
    return strings[0], strings[1], strings[2], entries


def _put_varint(out: bytearray, value: int) -> None:
    while True:
        b = value & 0x7F
        value >>= 7
        if value:
            out.append(b | 0x80)
        else:
            out.append(b)
            return


def _put_bytes(out: bytearray, number: int, data: bytes) -> None:
    _put_varint(out, (number << 3) | 2)
    _put_varint(out, len(data))
    out += data


def encode_message(project_guid, data_id, timestamp, entries) -> bytes:
    """Canonical bytes: fields in number order, empty strings omitted, map
    entries in ascending key-byte order, each with its key then value."""
    out = bytearray()
    for number, text in ((1, project_guid), (2, data_id), (3, timestamp)):
        if text:
            _put_bytes(out, number, text.encode("utf-8"))
    items = sorted(((k.encode("utf-8"), v) for k, v in (entries or {}).items()),
                   key=lambda kv: kv[0])
    for key, value in items:
        entry = bytearray()
        _put_bytes(entry, 1, key)
        entry.append((2 << 3) | 1)
        entry += _DOUBLE.pack(float(value))
        _put_bytes(out, 4, bytes(entry))
    return bytes(out)
