"""PNG decoding of file bytes held in a binary column.

The data set keeps raw PNG files as the ``content`` column of a binary-file listing, and Spark's
image source only reads from paths, so decoding runs as an Arrow-batched pandas UDF over that
column.  The per-file work is a small NumPy helper: parse chunks, inflate, undo the scanline
filters and reduce colour to one grey value.

Grey conversion: greyscale is taken as stored; RGB(A) and palette images become
``round(0.299 R + 0.587 G + 0.114 B)``; alpha is dropped.  Bit depths 1, 2 and 4 are scaled to
0..255.  ``maxval`` is the format maximum of the result: 255, or 65535 for 16-bit files.
A file that is not a complete, consistent PNG decodes to ``ok = false``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bit depths each colour type allows.
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Adam7 passes as (row start, column start, row step, column step).
ADAM7 = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))

# Files that are decoded and passed on together: a raster takes many times the room of its compressed file.
TILES = 128

DECODED = T.StructType(
    [
        T.StructField("ok", T.BooleanType(), False),
        T.StructField("height", T.IntegerType(), True),
        T.StructField("width", T.IntegerType(), True),
        T.StructField("maxval", T.IntegerType(), True),
        T.StructField("pixels", T.ArrayType(T.IntegerType(), False), True),
    ]
)


class PngError(ValueError):
    pass


def _chunks(data: bytes):
    if data[:8] != SIGNATURE:
        raise PngError("signature")
    pos = 8
    while True:
        if pos + 12 > len(data):
            raise PngError("truncated chunk")
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        end = pos + 8 + length
        if end + 4 > len(data):
            raise PngError("truncated chunk")
        body = data[pos + 8 : end]
        (crc,) = struct.unpack(">I", data[end : end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError("crc")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end + 4


def _unfilter(lines: np.ndarray, bpp: int) -> np.ndarray:
    """Undoes the scanline filters of equally large (sub)images at once.

    ``lines`` is ``(images, height, 1 + stride)``, each scanline led by its filter type.  A byte depends on
    those to the left, above and above left, so all bytes of one diagonal, in all images, are independent:
    the loop runs over diagonals, not bytes.
    """
    kinds, data = lines[:, :, 0], lines[:, :, 1:]
    if not kinds.any():
        return data
    count, height, stride = data.shape
    columns = -(-stride // bpp)
    padded = np.zeros((count, height, columns * bpp), np.int16)
    padded[:, :, :stride] = data
    padded = padded.reshape(count, height, columns, bpp)
    # Indexed by diagonal, image and row; one more row and two more diagonals stand for what lies outside.
    given = np.zeros((columns + height - 1, count, height, bpp), np.int16)
    for r in range(height):
        given[r:r + columns, :, r] = padded[:, r].transpose(1, 0, 2)
    out = np.zeros((columns + height + 1, count, height + 1, bpp), np.int16)
    for d in range(columns + height - 1):
        first, last = max(0, d - columns + 1), min(height, d + 1)
        left, up, corner = out[d + 1, :, first + 1:last + 1], out[d + 1, :, first:last], out[d, :, first:last]
        kind = kinds[:, first:last, None]
        to_left, to_up, to_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kind, [np.int16(0), left, up, (left + up) >> 1, nearest])
        out[d + 2, :, first + 1:last + 1] = (given[d, :, first:last] + guess) & 0xFF
    done = np.empty((count, height, columns, bpp), np.uint8)
    for r in range(height):
        done[:, r] = out[r + 2:r + 2 + columns, :, r + 1].transpose(1, 0, 2)
    return done.reshape(count, height, -1)[:, :, :stride]


def _samples(lines: np.ndarray, width: int, depth: int, channels: int) -> np.ndarray:
    """Unfiltered scanlines to a (height, width, channels) array of sample values."""
    height = lines.shape[0]
    if depth == 8:
        vals = lines[:, : width * channels]
    elif depth == 16:
        pairs = lines[:, : width * channels * 2].reshape(height, -1, 2)
        vals = pairs[..., 0].astype(np.int64) * 256 + pairs[..., 1]
    else:
        bits = np.unpackbits(lines, axis=1)
        per = bits[:, : width * channels * depth].reshape(height, -1, depth)
        weights = 1 << np.arange(depth - 1, -1, -1)
        vals = (per * weights).sum(axis=2)
    return vals.reshape(height, width, channels).astype(np.int64)


@dataclass
class _File:
    """A file's header and inflated scanlines, as ``(height, width, row start, column start, row step, column
    step, lines)`` per subimage."""

    width: int
    height: int
    depth: int
    colour: int
    palette: np.ndarray | None
    parts: list[tuple]

    @property
    def channels(self) -> int:
        return CHANNELS[self.colour]

    @property
    def bpp(self) -> int:
        return max(1, self.channels * self.depth // 8)


def _parse(data: bytes) -> _File:
    header = None
    palette = None
    idat = []
    for kind, body in _chunks(bytes(data)):
        if header is None:
            if kind != b"IHDR" or len(body) != 13:
                raise PngError("IHDR first")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3).astype(np.int64)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise PngError("incomplete")
    width, height, depth, colour, compression, filtering, interlace = header
    if width == 0 or height == 0 or colour not in CHANNELS or depth not in DEPTHS[colour]:
        raise PngError("header")
    if compression != 0 or filtering != 0 or interlace not in (0, 1):
        raise PngError("header")
    inflater = zlib.decompressobj()
    raw = inflater.decompress(b"".join(idat))
    if not inflater.eof:
        raise PngError("truncated image data")
    raw = np.frombuffer(raw, dtype=np.uint8)
    parts, offset = [], 0
    for r0, c0, dr, dc in (ADAM7 if interlace else ((0, 0, 1, 1),)):
        h, w = -(-max(height - r0, 0) // dr), -(-max(width - c0, 0) // dc)
        if not h or not w:
            continue
        size = h * (1 + (w * CHANNELS[colour] * depth + 7) // 8)
        lines = raw[offset:offset + size]
        if lines.size != size or lines.reshape(h, -1)[:, 0].max() > 4:
            raise PngError("image data")
        parts.append((h, w, r0, c0, dr, dc, lines.reshape(h, -1)))
        offset += size
    if offset != raw.size:
        raise PngError("image data size")
    return _File(width, height, depth, colour, palette, parts)


def _grey(file: _File, img: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    if file.colour == 3:
        if file.palette is None or img.max() >= len(file.palette):
            raise PngError("palette")
        img = file.palette[img[..., 0]]
    if file.colour in (2, 3, 6):
        grey = np.floor(img[..., :3] @ np.array([0.299, 0.587, 0.114]) + 0.5)
    else:
        grey = img[..., 0]
        if file.depth < 8:
            grey = grey * (255 // ((1 << file.depth) - 1))
    return file.height, file.width, 65535 if file.depth == 16 else 255, np.asarray(grey).reshape(-1).astype(np.int32)


def decode_files(contents: Iterable[bytes | None]) -> list[tuple[int, int, int, np.ndarray] | None]:
    """``(height, width, maxval, pixels)`` of each file, or None where the bytes are no complete, valid PNG.

    ``pixels`` is a flat row-major int array.  Equally large images are unfiltered together.
    """
    files: list[_File | None] = []
    for data in contents:
        try:
            files.append(None if data is None else _parse(data))
        except (PngError, zlib.error, struct.error, ValueError):
            files.append(None)
    groups: dict[tuple, list[tuple[int, int]]] = {}
    for i, file in enumerate(files):
        for k, part in enumerate(file.parts if file else ()):
            groups.setdefault((part[-1].shape, file.bpp), []).append((i, k))
    plain = {}
    for (_, bpp), members in groups.items():
        for key, lines in zip(members, _unfilter(np.stack([files[i].parts[k][-1] for i, k in members]), bpp), strict=True):
            plain[key] = lines
    out: list[tuple[int, int, int, np.ndarray] | None] = []
    for i, file in enumerate(files):
        if file is None:
            out.append(None)
            continue
        img = np.zeros((file.height, file.width, file.channels), np.int64)
        for k, (_, w, r0, c0, dr, dc, _) in enumerate(file.parts):
            img[r0::dr, c0::dc] = _samples(plain[i, k], w, file.depth, file.channels)
        try:
            out.append(_grey(file, img))
        except PngError:
            out.append(None)
    return out


def decode_png(data: bytes) -> tuple[int, int, int, np.ndarray]:
    """One file as ``decode_files`` gives it; raises ``PngError`` for bytes that are no complete, valid PNG."""
    found = decode_files([data])[0]
    if found is None:
        raise PngError("not a complete PNG")
    return found


def _decode_series(content: pd.Series) -> pd.DataFrame:
    found = decode_files(content)
    return pd.DataFrame({
        "ok": [x is not None for x in found],
        **{name: pd.array([x and x[k] for x in found], dtype="Int32") for k, name in enumerate(("height", "width", "maxval"))},
        "pixels": [x and x[3] for x in found],
    })


def _slices(batches: Iterable[pd.DataFrame | pd.Series]) -> Iterator[pd.DataFrame | pd.Series]:
    """The rows of ``batches``, at most ``TILES`` at a time."""
    for batch in batches:
        for begin in range(0, len(batch), TILES):
            yield batch.iloc[begin:begin + TILES]


def _decode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for part in _slices(batches):
        yield _decode_series(part)


_decode_udf = F.pandas_udf(_decode_batches, returnType=DECODED)


def decode(content: Column | str) -> Column:
    """Column expression decoding PNG bytes to ``struct<ok, height, width, maxval, pixels>``."""
    return _decode_udf(F.col(content) if isinstance(content, str) else content)


def decode_frame(df: DataFrame, content: str = "content") -> DataFrame:
    """Replaces the bytes column by ``ok, height, width, maxval, grey`` with ``mapInPandas``.

    As a plan operator (not a scalar UDF), decoding is never duplicated by filter pushdown, and
    identical sub-plans that contain it can share one exchange.
    """
    keep = [f for f in df.schema.fields if f.name != content]
    schema = T.StructType(keep + [
        T.StructField("ok", T.BooleanType(), False),
        T.StructField("height", T.IntegerType(), True),
        T.StructField("width", T.IntegerType(), True),
        T.StructField("maxval", T.IntegerType(), True),
        T.StructField("grey", T.ArrayType(T.IntegerType(), False), True),
    ])
    names = [f.name for f in keep]

    def run(batches):
        for pdf in _slices(batches):
            dec = _decode_series(pdf[content])
            out = pdf[names].reset_index(drop=True)
            out["ok"] = dec["ok"].to_numpy()
            out["height"] = dec["height"]
            out["width"] = dec["width"]
            out["maxval"] = dec["maxval"]
            out["grey"] = dec["pixels"]
            yield out

    return df.mapInPandas(run, schema)


def status_frame(df: DataFrame, content: str = "content") -> DataFrame:
    """Replaces the bytes column by ``ok, height, width, maxval, binary`` without returning pixels.

    For validation, which needs only whether a file decodes, its size and whether every sample is
    0 or the format maximum: the pixel arrays stay in the Python worker instead of crossing back
    to the JVM only to be dropped.
    """
    keep = [f for f in df.schema.fields if f.name != content]
    schema = T.StructType(keep + [
        T.StructField("ok", T.BooleanType(), False),
        T.StructField("height", T.IntegerType(), True),
        T.StructField("width", T.IntegerType(), True),
        T.StructField("maxval", T.IntegerType(), True),
        T.StructField("binary", T.BooleanType(), False),
    ])
    names = [f.name for f in keep]

    def run(batches):
        for pdf in _slices(batches):
            dec = _decode_series(pdf[content])
            out = pdf[names].reset_index(drop=True)
            out["ok"] = dec["ok"].to_numpy()
            out["height"] = dec["height"]
            out["width"] = dec["width"]
            out["maxval"] = dec["maxval"]
            out["binary"] = [bool(ok) and bool(np.all((px == 0) | (px == m)))
                             for ok, px, m in zip(dec["ok"], dec["pixels"], dec["maxval"])]
            yield out

    return df.mapInPandas(run, schema)
