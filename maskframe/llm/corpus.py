"""What the corpus operators share: table readers, the written tables that cut lineage, and chunks.

A chunk is a bounded share of the documents, chosen by a hash of the id, that one Python call
handles as Arrow arrays.  The number of chunks follows the bytes of text, so a chunk keeps its size
however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.session import scratch_path

CHUNK_BYTES = 8 << 20
MIN_CHUNKS = 64
#: Regular expression of a word: a run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(root).rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the cluster's shared work folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chunk_count(docs: DataFrame, text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> int:
    """Chunks that give each about ``chunk_bytes`` of UTF-8 text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(MIN_CHUNKS, -(-total // chunk_bytes))


def chunk_of(key: str | Column, chunks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int")


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` as one column ``_doc`` beside copies of ``columns``, so that columns added later clash with none."""
    return docs.select(F.struct("*").alias("_doc"), *columns)


def unpacked(rows: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns inside ``_doc``, the text replaced by ``text`` if that is given."""
    names = rows.schema["_doc"].dataType.names
    return rows.select(*[(text if text is not None and n == "text" else F.col("_doc").getField(n)).alias(n) for n in names])
