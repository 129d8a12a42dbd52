"""The file listing: roles of files by folder and name, and decoding of the PNG files.

Paths look like ``.../train/images/{id}.png``, ``.../train/masks/{id}.png`` and
``.../test/images/{id}.png``.  Anything else (stray ``.DS_Store``, ``README.txt``, other folders)
has no role.  Path parsing is plain string expressions, so it runs inside whole-stage codegen and
never touches the ``content`` column; decoding is the only Python step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskframe.sources import png

TRAIN_IMAGES = "/train/images/"
TRAIN_MASKS = "/train/masks/"
TEST_IMAGES = "/test/images/"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_roles(files: DataFrame) -> DataFrame:
    """Adds ``name``, ``id``, ``split`` and ``kind`` to a file listing; decodes nothing.

    ``id`` is the name without a final ``.png`` (null for other names); ``split`` is ``train``
    or ``test`` by folder, ``kind`` ``image`` or ``mask``.
    """
    path = F.col("path")
    name = file_name(path)
    is_png = name.endswith(".png")
    split = (
        F.when(path.contains(TRAIN_IMAGES) | path.contains(TRAIN_MASKS), F.lit("train"))
        .when(path.contains(TEST_IMAGES), F.lit("test"))
    )
    kind = (
        F.when(path.contains(TRAIN_MASKS), F.lit("mask"))
        .when(path.contains(TRAIN_IMAGES) | path.contains(TEST_IMAGES), F.lit("image"))
    )
    return files.withColumns(
        {
            "name": name,
            "id": F.when(is_png, F.expr("substring(name, 1, length(name) - 4)")),
            "split": split,
            "kind": kind,
        }
    )


def png_files(files: DataFrame, split: str | None = None, kind: str | None = None) -> DataFrame:
    """Files that carry a role and a ``{id}.png`` name, optionally of one split and kind.

    The split and kind conditions are path predicates, so Parquet can skip row groups by path.
    """
    roles = file_roles(files).where(F.col("id").isNotNull() & F.col("kind").isNotNull())
    if split is not None:
        roles = roles.where(F.col("split") == split)
    if kind is not None:
        roles = roles.where(F.col("kind") == kind)
    return roles


def decoded(files: DataFrame) -> DataFrame:
    """Decodes ``content`` into ``ok, height, width, maxval, grey`` and drops the bytes.

    ``grey`` holds integer sample values on the file's scale (0..maxval), row-major.
    """
    return png.decode_frame(files, "content")


def decoded_status(files: DataFrame) -> DataFrame:
    """Decodes ``content`` into ``ok, height, width, maxval, binary`` only, for validation."""
    return png.status_frame(files, "content")
