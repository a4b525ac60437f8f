"""Distributed connected components of a graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.llm.frames import join_group_aggregates, staged


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node in the two-column ``edges`` to the smallest node in its connected component.

    Returns ``(id, root)``, excluding the roots themselves. Large-star and small-star steps (Kiveris
    et al., 2014) alternate until the graph is a star forest. Neighbours are only ever aggregated
    to their minimum, so a high-degree node costs no more than any other.
    """
    edges = staged(_orient_edges(edges, *map(F.col, edges.columns)))
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("id"), F.least(src, dst).alias("root")
    return df.where(src != dst).select(*endpoints).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("id", "root")
    joined_df = join_group_aggregates(edges, min_neighbours, ["root"], "left")
    return joined_df.select("id", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = join_group_aggregates(edges, _get_min_neighbours(edges), ["id"])
    node_to_relink = F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(
        F.col("root")
    )
    return _orient_edges(joined_df, node_to_relink, F.col("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("id", "root")).alias("is_root", "node")
    )
    role_count = F.count_if(F.col("is_root") == 0) + F.max("is_root")
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .where("roles > 1")
        .count()
        == 0
    )
