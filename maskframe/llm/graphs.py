"""Connected components of link tables of any size.

Every round hooks each node to its smallest neighbour, follows two links at once and contracts the
graph: edges are renamed to their ends' new labels and those that fall together vanish.  A star of any
size collapses in two rounds.  Tables are written between steps, so joins on a node with very many links
can be split, and a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskframe.llm.corpus import written


def _renamed(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by its label, where it has one."""
    names = labels.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
    joined = rows.join(names, F.col(column) == F.col("_node"), "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_node", "_label")


def components(edges: DataFrame) -> DataFrame:
    """``node, label`` for all nodes of ``edges`` (``a, b``): the smallest node that links reach."""
    edges = written(edges.where("a != b").select("a", "b"), "edges")
    known = None
    while True:
        both = edges.unionAll(edges.select("b", "a")).toDF("node", "other")
        hooked = written(both.groupBy("node").agg(F.min("other").alias("label")).select(
            "node", F.least("node", "label").alias("label")), "hooks")
        labels = written(_renamed(hooked, "label", hooked), "labels")
        known = labels if known is None else written(_renamed(known, "label", labels), "components")
        edges = _renamed(_renamed(edges, "a", labels), "b", labels)
        edges = written(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return known
