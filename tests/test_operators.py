import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clintab.operators.records import BLOCK, join_facts, number_rows, pick_per_key, sequence_within


def _skewed_rows(n=3000, seed=7):
    # Made-up rows: one hot key with about a third of the rows, ties in the
    # order column, null order values and null flags.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 200)}"
        order = None if rnd.random() < 0.1 else rnd.randint(0, 50)
        flag = None if rnd.random() < 0.03 else rnd.random() < 0.6
        rows.append((key, order, i, flag))
    return rows



def test_sequence_within_matches_windows(spark):
    df = spark.createDataFrame(_skewed_rows(), "k string, o int, id long, f boolean")
    order = [F.asc_nulls_last("o"), F.asc("id")]
    got = sequence_within(df, ["k"], order, "seq", counts={"c": F.col("f"), "d": F.col("f")}, propagate_null=["c"],
                          per_key={"mx": F.max("o")})
    w = Window.partitionBy("k").orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.coalesce(F.col("f"), F.lit(False)).cast("long")).over(run)
    seen_null = F.max(F.col("f").isNull().cast("int")).over(run)
    want = df.select(
        "id", F.row_number().over(w).alias("seq"), F.when(seen_null == 0, total).alias("c"), total.alias("d"),
        F.max("o").over(Window.partitionBy("k")).alias("mx"),
    )
    a = sorted(tuple(r) for r in got.select("id", "seq", "c", "d", "mx").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


def test_number_rows_dense_in_order(spark):
    df = spark.createDataFrame([(x,) for x in random.Random(3).sample(range(10**9), 2000)], "x long")
    rows = number_rows(df, ["x"], partitions=6).orderBy("x").collect()
    assert [r.row_no for r in rows] == list(range(1, 2001))


def test_pick_per_key_null_order_sorts_last(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", None, 11), ("a", 3, 12), ("b", None, 1)], "k string, o int, v int")
    first = {r.k: r.v for r in pick_per_key(df, ["k"], ["o"], {"v": "v"}, "first").collect()}
    last = {r.k: r.v for r in pick_per_key(df, ["k"], ["o"], {"v": "v"}, "last").collect()}
    assert first == {"a": 10, "b": 1} and last == {"a": 11, "b": 1}


def test_dense_rank_non_null_and_running_count(spark):
    from clintab.operators.records import dense_rank_non_null, running_count
    rows = [("a", 1, 5), ("a", 2, None), ("a", 3, 5), ("a", 4, 2), ("b", 1, None), ("b", 2, 7)]
    df = spark.createDataFrame(rows, "k string, o int, w int")
    win = Window.partitionBy("k").orderBy("o")
    got = df.select(
        "k", "o", dense_rank_non_null(F.col("w"), ["k"]).alias("r"),
        running_count(F.col("w") > 3, win).alias("c"),
        running_count(F.col("w") > 3, win, propagate_null=False).alias("c2"),
    ).orderBy("k", "o").collect()
    assert [(r.r, r.c, r.c2) for r in got] == [
        (2, 1, 1), (None, None, 1), (2, None, 2), (1, None, 2), (None, None, 0), (1, None, 1)]


def test_facts_join_records_that_stay_together(spark):
    few = [(f"k{i % 40}", i // 40) for i in range(400)]
    many = [("hot", i * BLOCK) for i in range(50)]
    rows = [*few, *few[:30], *many, (None, 1), ("alone", None)]
    facts = spark.createDataFrame([(f"k{i}", i) for i in range(39)] + [("hot", -1), ("unused", 0)], "k string, fact int")
    joined = join_facts(spark.createDataFrame(rows, "k string, n long"), facts, ["k"], "n", once=True).withColumn("task", F.spark_partition_id()).collect()
    known = {r.k: r.fact for r in facts.collect()}
    assert sorted(((r.k, r.n, r.fact) for r in joined), key=repr) == sorted(((k, n, known.get(k)) for k, n in set(rows)), key=repr)
    tasks = {k: {r.task for r in joined if r.k == k} for k, _ in rows}
    assert all(len(tasks[k]) == 1 for k, _ in few) and len(tasks["hot"]) > 1
