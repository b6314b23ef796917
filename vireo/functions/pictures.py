"""Per-picture helpers used inside Arrow tasks: header facts and RGB pixels.

``sniff`` reads only the first bytes (signature and header). ``decode_rgb``
turns a whole picture into an ``H x W x 3`` uint8 array: grey is copied to all
three channels, palette entries are expanded, alpha is dropped without
blending, 16-bit samples keep their high byte, and lower bit depths are
scaled to 0-255.

Pillow decodes both formats when it is installed. Without it, PNG is decoded
here (zlib plus the five scanline filters, interlaced or not); a JPEG then
raises :class:`MissingDecoder`, which fails the job, because a sound picture
must not be taken for a broken one.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"

# PNG colour types: value -> (layout name, samples per pixel).
PNG_COLOR_TYPES = {0: ("grey", 1), 2: ("rgb", 3), 3: ("palette", 1), 4: ("grey_alpha", 2), 6: ("rgba", 4)}

# JPEG start-of-frame markers that carry the picture size.
JPEG_SOF_MARKERS = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}

# Adam7 interlace passes: (row start, column start, row step, column step).
ADAM7 = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]

#: Pictures whose rows are turned into Python objects together.
ROWS_AT_ONCE = 256

try:
    from PIL import Image as _PILImage
except ImportError:
    _PILImage = None


class DecodeError(ValueError):
    pass


class MissingDecoder(RuntimeError):
    """The installation cannot decode this format; says nothing about the picture."""


def picture_format(data: bytes | None) -> str | None:
    if not data:
        return None
    if data.startswith(PNG_SIGNATURE):
        return "png"
    if data.startswith(JPEG_SIGNATURE):
        return "jpeg"
    return None


def _png_header(data: bytes):
    if len(data) < 33 or data[12:16] != b"IHDR":
        return None
    width, height, depth, ctype, _, _, interlace = struct.unpack(">IIBBBBB", data[16:29])
    if ctype not in PNG_COLOR_TYPES or width == 0 or height == 0:
        return None
    return width, height, depth, ctype, interlace


def _jpeg_header(data: bytes):
    i = 2
    while i + 4 <= len(data):
        if data[i] != 0xFF:
            return None
        marker = data[i + 1]
        if marker == 0xFF:
            i += 1
            continue
        if marker in (0xD8, 0x01) or 0xD0 <= marker <= 0xD7:
            i += 2
            continue
        length = struct.unpack(">H", data[i + 2:i + 4])[0]
        if marker in JPEG_SOF_MARKERS:
            if i + 10 > len(data):
                return None
            height, width = struct.unpack(">HH", data[i + 5:i + 9])
            comps = data[i + 9]
            return width, height, {1: "grey", 3: "rgb", 4: "cmyk"}.get(comps)
        i += 2 + length
    return None


def sniff(data: bytes | None) -> tuple[str | None, int | None, int | None, str | None]:
    """(format, width, height, colour layout) from the signature and header only."""
    fmt = picture_format(data)
    if fmt == "png":
        head = _png_header(data)
        if head:
            return fmt, head[0], head[1], PNG_COLOR_TYPES[head[3]][0]
    elif fmt == "jpeg":
        head = _jpeg_header(data)
        if head:
            return fmt, head[0], head[1], head[2]
    return fmt, None, None, None


def _unfilter(raw: np.ndarray, rows: int, stride: int, bpp: int) -> np.ndarray:
    """Undo PNG scanline filters; ``raw`` holds ``rows`` lines of 1 + ``stride`` bytes."""
    lines = raw.reshape(rows, stride + 1)
    kinds = lines[:, 0]
    if kinds.max(initial=0) > 4:
        raise DecodeError("bad filter type")
    out = np.zeros((rows, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for r in range(rows):
        line = lines[r, 1:].astype(np.int32)
        kind = kinds[r]
        if kind == 0:
            cur = line
        elif kind == 2:
            cur = (line + prev) & 0xFF
        elif kind == 1:
            cur = line.copy()
            for c in range(bpp):
                cur[c::bpp] = np.cumsum(line[c::bpp]) & 0xFF
        else:
            cur = line.copy()
            for x in range(stride):
                a = cur[x - bpp] if x >= bpp else 0
                b = prev[x]
                if kind == 3:
                    cur[x] = (line[x] + ((a + b) >> 1)) & 0xFF
                else:
                    c = prev[x - bpp] if x >= bpp else 0
                    p = a + b - c
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                    pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                    cur[x] = (line[x] + pred) & 0xFF
        out[r] = cur
        prev = cur
    return out


def _samples(lines: np.ndarray, width: int, depth: int, channels: int) -> np.ndarray:
    """Scanline bytes to a ``rows x width x channels`` array of integer samples."""
    rows = lines.shape[0]
    if depth == 8:
        return lines[:, : width * channels].reshape(rows, width, channels).astype(np.int32)
    if depth == 16:
        pairs = lines[:, : width * channels * 2].reshape(rows, width, channels, 2).astype(np.int32)
        return (pairs[..., 0] << 8) | pairs[..., 1]
    bits = np.unpackbits(lines, axis=1)
    per = bits[:, : width * depth].reshape(rows, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.int32)
    return (per * weights).sum(axis=2).astype(np.int32)[:, :, None]


def _decode_png(data: bytes) -> np.ndarray:
    head = _png_header(data)
    if head is None:
        raise DecodeError("no header")
    width, height, depth, ctype, interlace = head
    layout, channels = PNG_COLOR_TYPES[ctype]
    if depth not in (1, 2, 4, 8, 16) or (depth < 8 and channels > 1) or (ctype == 3 and depth == 16):
        raise DecodeError("bad bit depth")
    pos, idat, palette, complete = 8, [], None, False
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length or pos + 12 + length > len(data):
            raise DecodeError("cut chunk")
        crc = struct.unpack(">I", data[pos + 8 + length:pos + 12 + length])[0]
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise DecodeError("chunk checksum")
        if kind == b"IDAT":
            idat.append(body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8)[: len(body) // 3 * 3].reshape(-1, 3)
        elif kind == b"IEND":
            complete = True
            break
        pos += 12 + length
    if not idat or not complete:
        raise DecodeError("no image data" if complete else "no end chunk")
    try:
        raw = zlib.decompressobj().decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(str(exc)) from exc
    bpp = max(1, depth * channels // 8)
    passes = ADAM7 if interlace else [(0, 0, 1, 1)]
    samples = np.zeros((height, width, channels), dtype=np.int32)
    offset = 0
    for r0, c0, dr, dc in passes:
        rows = (height - r0 + dr - 1) // dr if height > r0 else 0
        cols = (width - c0 + dc - 1) // dc if width > c0 else 0
        if rows == 0 or cols == 0:
            continue
        stride = (cols * channels * depth + 7) // 8
        need = rows * (stride + 1)
        chunk = raw[offset:offset + need]
        if len(chunk) < need:
            raise DecodeError("image data cut short")
        offset += need
        lines = _unfilter(np.frombuffer(chunk, dtype=np.uint8), rows, stride, bpp)
        samples[r0::dr, c0::dc] = _samples(lines, cols, depth, channels)
    if ctype == 3:
        if palette is None or samples.max(initial=0) >= len(palette):
            raise DecodeError("palette index out of range")
        return palette[samples[:, :, 0]]
    if depth == 16:
        eight = samples >> 8
    elif depth < 8:
        eight = samples * (255 // ((1 << depth) - 1))
    else:
        eight = samples
    eight = eight.astype(np.uint8)
    if layout in ("grey", "grey_alpha"):
        return np.repeat(eight[:, :, :1], 3, axis=2)
    return eight[:, :, :3]


def _decode_with_pillow(data: bytes) -> np.ndarray:
    import io

    with _PILImage.open(io.BytesIO(data)) as img:
        img.load()
        return np.asarray(img.convert("RGB"), dtype=np.uint8)


def decode_rgb(data: bytes | None) -> np.ndarray:
    """The picture as ``H x W x 3`` uint8; raises :class:`DecodeError` when it cannot be decoded."""
    fmt = picture_format(data)
    if fmt is None:
        raise DecodeError("not an image")
    if _PILImage is not None:
        try:
            return _decode_with_pillow(data)
        except Exception as exc:
            raise DecodeError(str(exc)) from exc
    if fmt == "png":
        return _decode_png(data)
    raise MissingDecoder("JPEG pictures need Pillow: install it for the Python of every executor")


def try_decode(data: bytes | None) -> np.ndarray | None:
    try:
        return decode_rgb(data)
    except (DecodeError, ValueError, IndexError, struct.error):
        return None


def failure_reason(data: bytes | None) -> str | None:
    """None when the picture decodes, else 'empty', 'truncated' or 'not_an_image'."""
    if not data:
        return "empty"
    if try_decode(data) is not None:
        return None
    return "truncated" if picture_format(data) else "not_an_image"


def few_at_once(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in views of at most ``ROWS_AT_ONCE``, however many pictures Spark puts in a batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)
