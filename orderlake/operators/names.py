"""Misspelt names: the nearest of many known names, without comparing all of them.

Two names are at most d letters apart only if leaving out up to d letters of each can make them equal.  So an
index holds every name under all that remains of it, and names that meet there are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import normal_name, rtrim_blanks


def _without_a_letter(name: Column) -> Column:
    """All that remains of a name when one letter is left out; an empty name stays."""
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def remains(name: Column, distance: int) -> Column:
    """Hashes of the name with up to `distance` letters left out, each once."""
    last = found = F.array(name)
    for _ in range(distance):
        last = F.array_distinct(F.flatten(F.transform(last, _without_a_letter)))
        found = F.concat(found, last)
    return F.array_distinct(F.transform(found, lambda x: F.xxhash64(x)))


def likely_customers(refused: DataFrame, customers: DataFrame, distance: int = 2) -> DataFrame:
    """For requests (seq, who) the customer whose company name is nearest, at most `distance` letters away.

    Names are compared without outer blanks and case.  `candidates` counts the customers at the smallest
    distance, of which the first by key is given.  Requests without such a company have no row.
    """
    requests = refused.filter("who is not null").select("seq", "who", normal_name("who").alias("name"))
    companies = (customers.filter("companyname is not null")
                 .select(normal_name("companyname").alias("company"), rtrim_blanks("customerid").alias("customerid")).distinct())

    def index(names: DataFrame) -> DataFrame:
        column = names.columns[0]
        parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few names would make few, long tasks
        spread = names.repartition(parts, column).distinct()
        return spread.select(column, F.explode(remains(F.col(column), distance)).alias("key"))

    # An index is many times its names, which the planner can't foresee: it must never be handed whole to every task.
    met = (index(requests.select("name")).join(index(companies.select("company")).hint("merge"), "key")
           .select("name", "company").distinct())
    near = (met.withColumn("distance", F.levenshtein("name", "company")).filter(F.col("distance") <= distance)
            .join(companies, "company").groupBy("name", "distance")
            .agg(F.min("customerid").alias("customerid"), F.count_distinct("customerid").alias("candidates"))
            .groupBy("name").agg(F.min(F.struct("distance", "customerid", "candidates")).alias("best")))
    return requests.join(near, "name").select("seq", "who", "best.customerid", "best.distance", "best.candidates")
