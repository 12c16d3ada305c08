from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from retention.operators.ordering import global_positions, next_within_key, running_max


def _many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")


def _restore(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=80))
def test_next_within_key_equals_lead(spark, keys):
    # Key 0 is made hot: it holds most rows, so it spans several partitions.
    data = [(0 if i % 3 else k, i, float(i * 10)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(data, "k int, o int, v double")
    _many_partitions(spark)
    try:
        got = sorted(map(tuple, next_within_key(df, "k", "o", "v", "nxt").select("k", "o", "nxt").collect()))
    finally:
        _restore(spark)
    want = sorted(
        map(tuple, df.select("k", "o", F.lead("v").over(Window.partitionBy("k").orderBy("o")).alias("nxt")).collect())
    )
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.none() | st.integers(0, 50)), min_size=1, max_size=80))
def test_running_max_equals_window(spark, pairs):
    data = [(0 if i % 3 else k, i, v) for i, (k, v) in enumerate(pairs)]
    df = spark.createDataFrame(data, "k int, o int, v int")
    _many_partitions(spark)
    try:
        got = sorted(map(tuple, running_max(df, "k", ["o"], "v", "m").select("k", "o", "m").collect()))
    finally:
        _restore(spark)
    seen = {}
    for k, _, v in data:
        seen.setdefault(k, []).append(max([x for x in (v, *seen.get(k, [])[-1:]) if x is not None], default=None))
    assert got == sorted((k, o, seen[k][sum(1 for a, b, _ in data if a == k and b < o)]) for k, o, _ in data)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.text(alphabet="abc", max_size=3)), min_size=1, max_size=60))
def test_global_positions_number_in_order(spark, pairs):
    df = spark.createDataFrame(list(dict.fromkeys(pairs)), "n int, s string")
    _many_partitions(spark)
    try:
        got = global_positions(df, [F.desc("n"), F.asc("s")], "p").collect()
    finally:
        _restore(spark)
    ordered = sorted(((r["n"], r["s"]) for r in got), key=lambda t: (-t[0], t[1]))
    assert sorted(r["p"] for r in got) == list(range(len(got)))
    assert [((r["n"], r["s"])) for r in sorted(got, key=lambda r: r["p"])] == ordered
