"""Connected components of a graph of any size, by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from millrace.llm.frames import STEP_SETTINGS, join_summary
from millrace.session import Relay, settings


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Move the lower end of each edge to that end's least neighbour."""
    onward = _least_neighbours(edges).withColumnRenamed("node", "root")
    return join_summary(edges, onward, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node, and its other lower neighbours, to the least of them."""
    moved = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_least = join_summary(edges, _least_neighbours(edges), "node")
    return with_least.select(moved.alias("node"), col("least").alias("root"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node that has a lower neighbour has no other neighbour."""
    ends = edges.select("node", lit(True).alias("is_upper")).union(
        edges.select("root", lit(False))
    )
    degrees = ends.groupBy("node").agg(
        count("*").alias("degree"), bool_or("is_upper").alias("is_upper")
    )
    return degrees.filter("is_upper AND degree > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all linked nodes that are not roots.

    ``links`` has two columns of one ordered type. Neighbours are only aggregated, never listed, so
    a node may have any number of them. Long chains take a logarithmic number of passes, each of
    which is written to the shared folder.
    """
    one, other = links.columns
    edges = links.select(
        greatest(one, other).alias("node"), least(one, other).alias("root")
    )
    passes = Relay(links.sparkSession)
    with settings(links.sparkSession, STEP_SETTINGS):
        edges = passes.hand_over(edges.filter("node != root"))
        while not _are_stars(edges):
            edges = passes.hand_over(_large_star(_small_star(edges)).distinct())
    return edges
