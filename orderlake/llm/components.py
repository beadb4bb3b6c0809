"""Connected components of a graph given as a table of links, found by rounds of joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.staging import stored


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point every node of a partition's links to the smallest that these links reach."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for u, v in zip(*(c.to_pylist() for c in batch.columns)):
            a, b = root(u), root(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    stars = [(x, r) for x in list(parent) if (r := root(x)) != x]
    u, v = np.array(stars, np.int64).reshape(-1, 2).T
    yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])


def components(links: DataFrame) -> DataFrame:
    """node and component, its smallest node, for every node of `links` but the smallest of each.

    `links` has two long columns in any direction, repeats allowed; a node linked to itself alone has
    no row.  Each round points all of a node's neighbours to its smallest one, first the larger
    neighbours, then the smaller ones; the number of rounds grows with the logarithm of the size.
    """
    a, b = (links[c] for c in links.columns)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v")
             .mapInArrow(_contract, "u long, v long"))
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
        edges = stored(small.select("col.*").filter("u > v").distinct(), "links")
