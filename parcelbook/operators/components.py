"""Connected components by randomised contraction.

Each iteration merges every node into the node with the smallest hash among those it is known to be
connected to, then relabels the edges. Even using only direct neighbours, the graph is expected to
shrink by a constant fraction, so a path graph still takes a logarithmic number of iterations (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). Each task also runs union-find within
its edge batches, which avoids a long tail of iterations. A high-degree node costs only a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.operators.combine import lookup
from parcelbook.storage.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest connected node) and the component's ``size``.

    ``nodes`` has one column of distinct integer ids, and ``edges`` has two columns of those ids.
    """
    edges = materialize(edges.toDF("a", "b"))
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_choose_merge_targets(edges, seed=len(mappings))))
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a <> b")
        edges = materialize(
            relabeled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    # Compose the mappings in reverse order, so each join is only as large as that iteration's mapping.
    roots = nodes.toDF("node").withColumn("target", F.col("node"))
    if mappings:
        composed = mappings.pop()
        while mappings:
            composed = _relabel_nodes(mappings.pop(), "target", composed)
        roots = _relabel_nodes(roots, "target", materialize(composed))
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, ["target"]).select("node", "component", "size")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Map each node to the node with the smallest hash that it is connected to within the batch."""
        for batch in batches:
            endpoints = np.concatenate([batch[["draw_a", "a"]], batch[["draw_b", "b"]]])
            nodes_by_hash, indices = np.unique(endpoints, axis=0, return_inverse=True)
            indices = indices.reshape(2, -1)
            roots = np.arange(len(nodes_by_hash))
            while (roots[indices[0]] != roots[indices[1]]).any():
                np.minimum.at(
                    roots, roots[indices].max(axis=0), roots[indices].min(axis=0)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield pd.DataFrame(
                {
                    "node": nodes_by_hash[:, 1],
                    "draw": nodes_by_hash[roots, 0],
                    "offer": nodes_by_hash[roots, 1],
                }
            )

    hashed_edges = edges.withColumns(
        {
            f"draw_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    candidates = hashed_edges.mapInPandas(
        find_local_roots, "node bigint, draw bigint, offer bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("offer", "draw").alias("target"))


def _relabel_nodes(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    mapping = targets.select(F.col("node").alias(column), F.col("target").alias("_new"))
    return (
        lookup(df, mapping, [column], "left")
        .withColumn(column, F.coalesce("_new", column))
        .drop("_new")
    )
