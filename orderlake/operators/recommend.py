"""Products to recommend: those that sell together with what a customer has bought.

A customer's score for a product is a row of purchases times the matrix of products bought together.
The matrix is cut into blocks of candidates and the customers into slices; each block meets each slice in a
task of its own, which keeps the best few.  Customers come with all their purchases in one row, and
candidates with all their counts, and slices are large, so that little is copied for these meetings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.baskets import baskets, pairs_together
from orderlake.session import staged

#: Candidates of a block, counts of a block, and purchases of a slice on average.
BLOCK, CELLS, SLICE = 4096, 1 << 24, 4_000_000
_AT_ONCE = 512


def bought_together(orders: DataFrame) -> DataFrame:
    """Per `candidate` the other `products` that orders hold with it, and in how many `orders` each; orders: baskets."""
    pairs = pairs_together(orders)
    sides = F.array(*[F.struct(F.col(a).alias("candidate"), F.struct(F.col(b).alias("product"), "orders").alias("other"))
                      for a, b in (("product_a", "product_b"), ("product_b", "product_a"))])
    return (pairs.select(F.inline(sides)).groupBy("candidate").agg(F.collect_list("other").alias("other"))
            .select("candidate", F.col("other.product").alias("products"), F.col("other.orders").alias("orders")))


def _lists(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The joined lists of a column, and the length of each."""
    lists = table.column(column).combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)


def _best_of_block(top: int):
    """The `top` candidates of each customer from one slice of purchases and one block of the matrix."""
    def score(bought: pa.Table, matrix: pa.Table) -> pa.Table:
        names, best = [pa.array([], pa.string())], [np.zeros((0, 2), np.int64)]
        if bought.num_rows and matrix.num_rows:
            matrix = matrix.sort_by("candidate")
            candidates = matrix.column("candidate").to_numpy()
            other, n = _lists(matrix, "products")
            products, row = np.unique(other, return_inverse=True)
            orders = _lists(matrix, "orders")[0]
            table = np.zeros((len(products) + 1, len(candidates)), np.min_scalar_type(orders.max()))  # last: other products
            table[row, np.repeat(np.arange(len(candidates)), n)] = orders
            item, n = _lists(bought, "products")
            ends = np.cumsum(n)
            first = ends - n
            at = np.minimum(np.searchsorted(products, item), len(products) - 1)
            at = np.where(products[at] == item, at, len(products))
            own = np.minimum(np.searchsorted(candidates, item), len(candidates) - 1)
            has = candidates[own] == item
            last = np.arange(len(candidates))[::-1]  # of equal scores the smaller product comes first
            for a, b in _runs(first, ends):
                scores = np.stack([table[at[first[k]:ends[k]]].sum(0, dtype=np.int64) for k in range(a, b)])
                rows = slice(first[a], ends[b - 1])
                scores[np.repeat(np.arange(b - a), n[a:b])[has[rows]], own[rows][has[rows]]] = 0
                order = scores * len(candidates) + last
                if len(candidates) > top:
                    order = np.partition(order, len(candidates) - top, axis=1)[:, -top:]
                value, place = np.divmod(order, len(candidates))
                who, k = np.nonzero(value > 0)
                names.append(bought.column("customerid").take(pa.array(a + who)).combine_chunks())
                best.append(np.stack([candidates[len(candidates) - 1 - place[who, k]], value[who, k]], axis=1))
        found = np.concatenate(best)
        return pa.table({"customerid": pa.chunked_array(names, pa.string()), "productid": found[:, 0], "score": found[:, 1]})

    return score


def _runs(first: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of customers with about _AT_ONCE purchases each."""
    a = 0
    while a < len(first):
        b = max(a + 1, int(np.searchsorted(ends, first[a] + _AT_ONCE, "right")))
        yield a, b
        a = b


def recommend_products(fact: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """Per customer the `top` active products not bought yet that sell most often with those bought.

    Returns customerid, rank, productid and score: the number of shared orders, summed over all products
    that the customer has bought.  Ties go to the smaller product.  Lines without a customer count as
    orders only.
    """
    orders = staged(baskets(fact, "customerid"), "baskets")
    active = products.filter("discontinued = 0").select(F.col("productid").alias("candidate")).distinct()
    matrix = staged(bought_together(orders).join(active, "candidate", "left_semi"), "bought-together")
    bought = staged(orders.filter("customerid is not null").select("customerid", F.explode("products").alias("productid"))
                    .groupBy("customerid").agg(F.collect_set("productid").alias("products")), "purchases")
    candidates, others = matrix.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("products")), F.lit(0))).first()
    blocks = max(1, -(-candidates // BLOCK), -(-candidates * others // CELLS))
    slices = -(-(bought.agg(F.sum(F.size("products"))).first()[0] or 0) // SLICE) or 1
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>")) for n in (blocks, slices)]
    left = bought.withColumn("slice", F.pmod(F.xxhash64("customerid"), F.lit(slices))).withColumn("block", every[0])
    right = matrix.withColumn("block", F.pmod(F.xxhash64("candidate"), F.lit(blocks))).withColumn("slice", every[1])
    found = left.groupBy("slice", "block").cogroup(right.groupBy("slice", "block")).applyInArrow(
        _best_of_block(top), "customerid string, productid long, score long")
    order = Window.partitionBy("customerid").orderBy(F.desc("score"), "productid")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("customerid", "rank", "productid", "score"))
