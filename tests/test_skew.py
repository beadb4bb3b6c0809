"""A key holding a third of all rows: results stay exact when Spark splits its join."""

import contextlib
import io

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def conf(spark, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_salted_join_equals_plain_join_and_finds_the_hot_key(spark):
    from orderlake.operators import skew
    big = spark.createDataFrame(
        [("hot" if i % 3 == 0 else (None if i % 11 == 0 else f"k{i % 50}"), i)
         for i in range(3000)], "k STRING, v INT")
    lookup = spark.createDataFrame([(f"k{i}", i) for i in range(40)] + [("hot", -1)],
                                   "k STRING, w INT")
    plain = sorted(big.join(lookup, "k", "left").collect(), key=repr)
    salted = sorted(skew.salted_left_join(big, lookup, "k", salts=8).collect(), key=repr)
    assert [tuple(r) for r in salted] == [tuple(r) for r in plain]
    hot = [r["_hot_key"] for r in skew.hot_keys(big, "k", 8).collect()]
    assert "hot" in hot and len(hot) <= 8
