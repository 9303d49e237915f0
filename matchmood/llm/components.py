"""Connected components of links between rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared folder and read it from there: lineage ends, and lost executors cost nothing."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lowest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ends of the links (a, b), and for each the smallest end that it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        for at in (a, b, label[a], label[b]):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def connect(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The columns node and component (its smallest node) for every node that is linked with a smaller one.

    Alternates two steps until nothing changes: every node's larger neighbours are linked with its smallest neighbour,
    then its smaller ones are.  Each step shuffles links, never whole components, and a chain of n links takes about
    log n rounds.
    """
    edges = saved(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.select("node", F.col("component").alias("other")).union(edges.select(F.col("component"), F.col("node")))
        low = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        large = both.join(low, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        low = large.groupBy("node").agg(F.min("other").alias("low"))
        small = large.join(low, "node").select(F.explode(F.array(F.struct("node", F.col("low").alias("component")), F.struct(F.col("other").alias("node"), F.col("low").alias("component")))).alias("edge"))
        edges = saved(small.select("edge.*").where("node != component").distinct(), "links")
