"""Words, hashed words and hashed word windows of an Arrow text column, a batch at a time.

A word is a run of characters other than the ASCII white space ``[\\x20\\x09-\\x0D]``.  Texts are split
and dictionary-encoded by Arrow; only the distinct words of a batch are hashed, and windows are
combined with NumPy, so no Python loop runs over the words of a text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Keys of the two independent word hashes.
_KEYS = ("0123456789abcdef", "fedcba9876543210")


def split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``offsets, words``: text ``i`` (null: none) has the words ``offsets[i]:offsets[i + 1]``."""
    texts = texts.cast(pa.large_string())
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)
    if not pc.all(full, min_count=0).as_py():
        words, parents = words.filter(full), parents.filter(full)
    counts = np.bincount(parents.to_numpy(zero_copy_only=False), minlength=len(texts))
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64), words


def word_hashes(words: pa.Array, second: bool = False) -> np.ndarray:
    """A 64-bit hash of every word, the same in every batch and process; ``second``: an independent
    one, for keys of 128 bits."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, hash_key=_KEYS[second], categorize=False) if len(distinct) \
        else np.zeros(0, np.uint64)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` consecutive words from each position (shorter by ``width - 1``).

    Windows are put together from windows of power-of-two widths, so the cost grows with the
    logarithm of the width.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    done, out, power, step = 0, None, hashes, 1
    while True:
        if width & step:
            if out is None:
                out = power
            else:
                n = min(len(out), len(power) - done)
                out = mix(out[:n] * np.uint64(_MIX[1]) + power[done:done + n])
            done += step
        if done == width:
            return out[:len(hashes) - width + 1]
        power = mix(power[:-step] * np.uint64(_MIX[0]) + power[step:])
        step *= 2


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Word positions at which a window of ``width`` words lies within one text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    total = int(counts.sum())
    first = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return first + np.arange(total)
