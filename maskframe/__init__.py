"""maskframe: Spark jobs for greyscale image-and-mask segmentation data sets.

Ingest PNG tiles, masks and depth metadata into DataFrames; profile, split, resize and augment
them; train image-level and pixel-level classifiers with MLlib or score a supplied network;
evaluate probability maps with intersection-over-union metrics and threshold sweeps; and export
run-length encoded masks.

The few Python functions that run on executors (PNG decoding, model feature maps) live in this
package.  They are pickled by value, so workers need only PySpark and NumPy, not this package.
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # pragma: no cover - older cloudpickle without by-value support
    pass

__version__ = "0.1.0"
