"""Connected regions of predicted masks, and masks without their small regions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

STATS = "run_id long, id string, min_size int, n long, t_area long, p_area long, inter long"


def label_regions(mask: np.ndarray) -> np.ndarray:
    """For each pixel of a two-dimensional mask, the flat position of its region's first pixel.

    Pixels belong together if they touch along an edge.  Neighbouring regions are merged all at once, each into
    one with an earlier first pixel, which at least halves their number every time.
    """
    place = np.arange(mask.size).reshape(mask.shape)
    across, down = mask[:, 1:] & mask[:, :-1], mask[1:] & mask[:-1]
    one = np.concatenate([place[:, :-1][across], place[:-1][down]])
    other = np.concatenate([place[:, 1:][across], place[1:][down]])
    first = place.ravel().copy()
    while True:
        a, b = first[one], first[other]
        apart = a != b
        if not apart.any():
            return first.reshape(mask.shape)
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        first[np.maximum(a, b)] = np.minimum(a, b)
        while (first != first[first]).any():
            first = first[first]


def without_small_regions(pairs: DataFrame, sizes: list[int]) -> DataFrame:
    """Areas of each predicted mask after regions of fewer than ``min_size`` pixels are set to 0, for each of ``sizes``.

    ``pairs`` holds ``run_id, id, height, width, truth, prob, threshold``.  Regions are found once per mask; only
    counts leave the task, in the form that the image scores are computed from.
    """
    least = np.array(sorted(set(sizes)), np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for run, tile, height, width, truth, prob, threshold in zip(*[
                    batch[c] for c in ("run_id", "id", "height", "width", "truth", "prob", "threshold")], strict=True):
                salt = truth.values.to_numpy(zero_copy_only=False) > 0
                mask = prob.values.to_numpy(zero_copy_only=False) > threshold.as_py()  # false for NaN, which nulls become
                region = label_regions(mask.reshape(height.as_py(), width.as_py())).ravel()
                size = np.bincount(region[mask], minlength=len(mask))
                overlap = np.bincount(region[mask & salt], minlength=len(mask))
                for s in least:
                    kept = size >= s
                    rows.append((run.as_py(), tile.as_py(), int(s), len(mask), int(salt.sum()), int(size[kept].sum()), int(overlap[kept].sum())))
            names = [field.split()[0] for field in STATS.split(", ")]
            types = [pa.int64(), pa.string(), pa.int32()] + [pa.int64()] * 4
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return pairs.select("run_id", "id", "height", "width", "truth", "prob", "threshold").mapInArrow(count, STATS)
