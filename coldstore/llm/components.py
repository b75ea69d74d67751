"""Connected components of a graph of documents."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coldstore.llm.storage import materialize_parquet
from coldstore.operators.joins import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` to its `root`, the smallest id in its connected component.

    Input edges point from `doc_id` to a smaller `root`. The result has one row per connected
    document, excluding the component roots. Each iteration advances a document's edge to its
    smallest neighbour by one hop (pointer jumping) and reattaches its other edges to that
    neighbour. Path lengths halve per iteration, the edge count never grows, and no task collects a
    whole component.
    """
    edges = materialize_parquet(edges.distinct())
    while True:
        min_edges = materialize_parquet(
            edges.groupBy("doc_id").agg(F.min("root").alias("lowest"))
        )
        joined_edges = join_lookup(
            join_lookup(edges, min_edges, ["doc_id"]),
            min_edges.toDF("root", "onward"),
            ["root"],
            "left",
        )
        is_min_edge = F.col("root") == F.col("lowest")
        observation = Observation()
        changed_count = F.count_if(~is_min_edge | F.col("onward").isNotNull()).alias(
            "moved"
        )
        updated_edges = joined_edges.observe(observation, changed_count).select(
            F.when(is_min_edge, F.col("doc_id"))
            .otherwise(F.col("root"))
            .alias("doc_id"),
            F.when(is_min_edge, F.nvl("onward", "root"))
            .otherwise(F.col("lowest"))
            .alias("root"),
        )
        edges = materialize_parquet(updated_edges)
        if not observation.get["moved"]:
            return min_edges.toDF("doc_id", "root")
