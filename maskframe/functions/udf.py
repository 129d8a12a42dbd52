"""User functions over rasters, run in Arrow batches.

``raster_udf(fn)`` wraps ``fn(array2d) -> array | scalar`` so it can be applied to a raster column:
each row's flat values are reshaped to ``(height, width)`` before ``fn`` sees them, and an array
result is flattened back row-major.  Prefer the built-in expressions in ``raster`` where they can
express the computation; use this for NumPy code.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def raster_udf(fn: Callable[[np.ndarray], object], returns: str = "raster"):
    """Column function ``f(values, height, width)``; ``returns`` is ``'raster'`` or ``'scalar'``."""
    if returns not in ("raster", "scalar"):
        raise ValueError("returns must be 'raster' or 'scalar'")

    def apply(values: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
        out = []
        for v, h, w in zip(values, height, width):
            if v is None:
                out.append(None)
                continue
            r = fn(np.asarray(v, dtype=np.float64).reshape(int(h), int(w)))
            out.append(np.asarray(r, dtype=np.float64).reshape(-1) if returns == "raster" else float(r))
        return pd.Series(out, dtype=object if returns == "raster" else "float64")

    kind = T.ArrayType(T.DoubleType()) if returns == "raster" else T.DoubleType()
    udf = F.pandas_udf(apply, returnType=kind)

    def call(values: Column, height: Column, width: Column) -> Column:
        return udf(values, height, width)

    return call
