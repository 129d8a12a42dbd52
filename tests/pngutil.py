"""Writes small PNG files for tests (Pillow is not needed)."""

import struct
import zlib

import numpy as np


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _filter_rows(raw: np.ndarray, bpp: int, kind: int) -> bytes:
    out = bytearray()
    prev = np.zeros(raw.shape[1], dtype=np.int64)
    for row in raw.astype(np.int64):
        left = np.concatenate([np.zeros(bpp, np.int64), row[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, np.int64), prev[:-bpp]])
        if kind == 0:
            f = row
        elif kind == 1:
            f = row - left
        elif kind == 2:
            f = row - prev
        elif kind == 3:
            f = row - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            f = row - pred
        out.append(kind)
        out += bytes((f % 256).astype(np.uint8))
        prev = row
    return bytes(out)


def png_bytes(pixels: np.ndarray, depth: int = 8, colour: int = 0, filter_kind: int = 0,
              palette: np.ndarray | None = None) -> bytes:
    """PNG for a (h, w) grey / index array or (h, w, 3) RGB array."""
    arr = np.asarray(pixels)
    h, w = arr.shape[:2]
    channels = {0: 1, 2: 3, 3: 1}[colour]
    if depth == 16:
        flat = arr.reshape(h, w * channels).astype(">u2").view(np.uint8).reshape(h, -1)
    elif depth == 8:
        flat = arr.reshape(h, w * channels).astype(np.uint8)
    else:
        bits = np.zeros((h, w * depth), dtype=np.uint8)
        for b in range(depth):
            bits[:, b::depth] = (arr >> (depth - 1 - b)) & 1
        flat = np.packbits(bits, axis=1)
    bpp = max(1, channels * depth // 8)
    raw = _filter_rows(flat, bpp, filter_kind)
    body = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, colour, 0, 0, 0))
    if palette is not None:
        body += _chunk(b"PLTE", bytes(np.asarray(palette, dtype=np.uint8).reshape(-1)))
    body += _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")
    return body
