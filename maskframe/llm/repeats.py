"""Which hashed windows of a corpus occur more than once: count-min sketches of chunks, merged.

Every chunk of documents counts its windows in a sketch with one row of counters.  The row is so
wide (``parts * 2**32`` counters) that few of them are used, so a sketch is stored sparsely: the
sorted numbers of its used counters, as differences, next to their counts.  Sketches are merged part
by part, in parallel.  A merged counter is never below the true count of a window that maps to it, so
a window with a counter of 1 certainly occurs once, and no repeated window is lost.  Each chunk gets
back only those of its own counters that reach 2: nothing is broadcast and no part grows beyond its
share of the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SCHEMA = "chunk int, part int, slots binary, counts binary"
ARROW = pa.schema([("chunk", pa.int32()), ("part", pa.int32()), ("slots", pa.binary()), ("counts", pa.binary())])
PART_WINDOWS = 4_000_000


def part_count(windows: int) -> int:
    return max(16, -(-windows // PART_WINDOWS))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A hash's part: its upper half scaled to ``parts``, so sorted hashes have sorted parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def pack(slots: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as differences, split into byte planes (the upper ones compress away)."""
    steps = np.diff(slots.astype(np.uint32), prepend=np.uint32(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def address(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A window's counter: its part in the upper, the counter within the part in the lower half."""
    return (part_of(hashes, parts) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def sketch(hashes: np.ndarray, chunk: int, parts: int) -> pa.Table:
    """A chunk's sketch, one row per part that has counters."""
    used, counts = np.unique(address(hashes, parts), return_counts=True)
    edges = np.searchsorted(used, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
    counts = np.minimum(counts, 255).astype(np.uint8)
    rows = [(chunk, p, pack(used[a:b]), counts[a:b].tobytes())
            for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
    return pa.table(list(map(list, zip(*rows, strict=True))) if rows else [[], [], [], []], schema=ARROW)


def merge(sketches: pa.Table) -> pa.Table:
    """Merges one part's sketches; returns to each chunk its counters that reach 2, with the sums
    (255 stands for anything above)."""
    slots = [unpack(x.as_py()) for x in sketches["slots"]]
    owner = np.repeat(np.arange(len(slots), dtype=np.int32), [len(x) for x in slots])
    slots = np.concatenate(slots)
    counts = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in sketches["counts"]])
    order = np.argsort(slots, kind="stable")
    ordered = slots[order]
    first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    sums = np.add.reduceat(counts[order].astype(np.int64), first)
    total = np.repeat(sums, np.diff(first, append=len(ordered)))
    repeated = total >= 2
    order, total = order[repeated], np.minimum(total[repeated], 255).astype(np.uint8)
    by_owner = np.argsort(owner[order], kind="stable")
    order, total = order[by_owner], total[by_owner]
    edges = np.searchsorted(owner[order], np.arange(len(sketches) + 1))
    chunks, part = sketches["chunk"].to_pylist(), sketches["part"][0].as_py()
    rows = [(chunks[i], part, pack(slots[order[a:b]]), total[a:b].tobytes())
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
    return pa.table(list(map(list, zip(*rows, strict=True))) if rows else [[], [], [], []], schema=ARROW)


def returned(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``addresses, sums`` of a chunk's repeated counters, sorted by address."""
    rows = rows.sort_by("part")
    if not len(rows):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint8)
    found = [(np.uint64(p) << np.uint64(32)) | unpack(s).astype(np.uint64)
             for p, s in zip(rows["part"].to_pylist(), rows["slots"].to_pylist(), strict=True)]
    return np.concatenate(found), np.concatenate([np.frombuffer(x, np.uint8) for x in rows["counts"].to_pylist()])


def lookup(addresses: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Index of each address in sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(addresses), -1)
    at = np.minimum(np.searchsorted(known, addresses), len(known) - 1)
    return np.where(known[at] == addresses, at, -1)

