"""Reporting hierarchy of the staff table: chain tops, depths and teams.

`reportsto` links each employee to a manager.  A link that matches nobody
(or a null one) makes the employee a top.  Employees on a cycle, or whose
chain runs into one, have no top.

Chains are resolved by pointer jumping: every round, each unresolved
employee replaces its pointer by its pointer's pointer, so the distance
covered doubles and a chain of length d resolves in about log2(d) rounds,
each one join over the staff table.  A round that resolves nobody proves
the rest are on or below a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import cut_lineage


def management_chain(employees: DataFrame) -> DataFrame:
    """(employeeid, root_id, depth) for every employees row; null on or below a cycle."""
    links = employees.select("employeeid", "reportsto")
    managers = links.select(F.col("employeeid").alias("reportsto")).distinct() \
        .withColumn("_known", F.lit(True))
    start = links.join(managers, "reportsto", "left")
    top = F.col("_known").isNull()
    state = cut_lineage(start.select(
        "employeeid",
        F.when(top, F.lit(None)).otherwise(F.col("reportsto")).alias("ptr"),
        F.when(top, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(top, F.col("employeeid")).alias("root_id"),
        F.when(top, F.lit(0)).alias("depth"),
        top.alias("done")).distinct())
    while True:
        nodes = state.select(F.col("employeeid").alias("ptr"), F.col("ptr").alias("p_ptr"),
                             F.col("dist").alias("p_dist"), F.col("root_id").alias("p_root"),
                             F.col("depth").alias("p_depth"), F.col("done").alias("p_done"))
        resolved = state.filter("done")
        pending = state.filter("NOT done").join(nodes, "ptr", "left")
        stepped = pending.select(
            "employeeid",
            F.when(F.col("p_done"), F.lit(None)).otherwise(F.col("p_ptr")).alias("ptr"),
            F.when(F.col("p_done"), F.col("dist"))
            .otherwise(F.col("dist") + F.col("p_dist")).alias("dist"),
            F.when(F.col("p_done"), F.col("p_root")).alias("root_id"),
            F.when(F.col("p_done"), F.col("dist") + F.col("p_depth")).alias("depth"),
            F.coalesce(F.col("p_done"), F.lit(False)).alias("done"))
        progressed = stepped.filter("done").take(1)
        state = cut_lineage(resolved.unionByName(stepped))
        if not progressed:
            break
    chain = state.select("employeeid", "root_id", F.col("depth").cast("int").alias("depth"))
    return employees.select("employeeid").join(chain, "employeeid", "left")


def team_orders(employees: DataFrame, orders: DataFrame) -> DataFrame:
    """Team size, own orders and team orders of every employee.

    A team is the employee plus everyone whose chain passes through them.
    The (manager, member) closure is built one level per round from the
    resolved chains only; its size is the sum of chain depths, so it grows
    with the staff table and its depth, never with the orders.
    """
    chain = management_chain(employees)
    acyclic = chain.filter(F.col("root_id").isNotNull()).select("employeeid")
    parent = (employees.select("employeeid", "reportsto")
              .join(acyclic, "employeeid", "left_semi")
              .join(acyclic.select(F.col("employeeid").alias("reportsto")), "reportsto",
                    "left_semi"))
    frontier = acyclic.select(F.col("employeeid").alias("member"),
                              F.col("employeeid").alias("manager"))
    closure = frontier
    while True:
        frontier = cut_lineage(
            frontier.join(parent.select(F.col("employeeid").alias("manager"),
                                        F.col("reportsto").alias("up")), "manager")
            .select("member", F.col("up").alias("manager")))
        if not frontier.take(1):
            break
        closure = closure.unionByName(frontier)
    own = (orders.filter(F.col("employeeid").isNotNull())
           .groupBy("employeeid").agg(F.count(F.lit(1)).alias("own_orders")))
    team = (closure.join(own.select(F.col("employeeid").alias("member"), "own_orders"),
                         "member", "left")
            .groupBy(F.col("manager").alias("employeeid"))
            .agg(F.count(F.lit(1)).alias("team_size"),
                 F.coalesce(F.sum("own_orders"), F.lit(0)).alias("team_orders")))
    return (employees.select("employeeid")
            .join(own, "employeeid", "left")
            .join(team, "employeeid", "left")
            .select("employeeid",
                    F.coalesce(F.col("team_size"), F.lit(1)).cast("bigint").alias("team_size"),
                    F.coalesce(F.col("own_orders"), F.lit(0)).cast("bigint").alias("own_orders"),
                    F.coalesce(F.col("team_orders"), F.col("own_orders"), F.lit(0))
                    .cast("bigint").alias("team_orders")))
