"""Block-wise ordered operators equal their single-window forms.

Random rows built here: one hot key holding most rows, keys with one row,
null values, null keys, repeated timestamps and id gaps.  Tiny block widths
force many block boundaries.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.operators import ordering
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    next_id = 1
    for _ in range(600):
        next_id += rnd.choice([1, 1, 2, 5, 17])
        key = rnd.choice([1] * 8 + [2, 3, None]) if rnd.random() > 0.01 else 99
        t = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 4000))
        v = rnd.choice([None, 0, 1, 1, 1, 0, 2])
        x = None if rnd.random() < 0.1 else rnd.random() * 10
        data.append((next_id, key, t, v, x))
    return spark.createDataFrame(data, "id long, k long, t timestamp, v int, x double")


@pytest.mark.parametrize("seconds", [1, 50, 100000])
def test_previous_value(spark, rows, seconds):
    got = ordering.previous_value(rows, ["k"], ["t", "id"], "v", ordering.time_block("t", seconds), "prev", "has")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = rows.withColumn("prev", F.lag("v").over(w)).withColumn("has", F.lag(F.lit(True), 1, False).over(w))
    cols = ["id", "k", "prev", "has"]
    assert_same_rows(got.select(cols).collect(), want.select(cols).collect())


@pytest.mark.parametrize("width", [1, 10, 1 << 20])
def test_last_known_and_running_max(spark, rows, width):
    got = ordering.last_known(rows, ["k"], ["id"], "v", ordering.id_block("id", width), "lk")
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.withColumn("lk", F.last("v", ignorenulls=True).over(w))
    assert_same_rows(got.select("id", "lk").collect(), want.select("id", "lk").collect())

    got = ordering.running_max_before(rows, ["k"], ["id"], "t", ordering.id_block("id", width), "m")
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.withColumn("m", F.max("t").over(w))
    assert_same_rows(got.select("id", "m").collect(), want.select("id", "m").collect())


@pytest.mark.parametrize("width", [1, 13, 1 << 20])
def test_dense_position_and_trailing_window(spark, rows, width):
    pos = ordering.dense_position(rows, ["k"], "id", ordering.id_block("id", width), "pos")
    want = rows.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("id")).cast("long"))
    assert_same_rows(pos.select("id", "pos").collect(), want.select("id", "pos").collect())

    aggs = {"n": F.count("x"), "s": F.sum("x"), "sd": F.stddev_samp("x")}
    got = ordering.trailing_rows_window(pos, ["k"], "pos", 5, aggs, block_rows=7)
    w = Window.partitionBy("k").orderBy("id").rowsBetween(-4, 0)
    want = rows.select("id", *[a.over(w).alias(n) for n, a in aggs.items()])
    assert_same_rows(got.select("id", "n", "s", "sd").collect(), want.collect(), tolerances={"s": 1e-9, "sd": 1e-9})


def test_global_numbering(spark, rows):
    got = ordering.dense_position(rows, [], ["t", "id"], ordering.time_block("t", 60), "n")
    want = rows.withColumn("n", F.row_number().over(Window.orderBy("t", "id")).cast("long"))
    assert_same_rows(got.select("id", "n").collect(), want.select("id", "n").collect())


@pytest.mark.parametrize("n", [1, 3, 50, 1000])
@pytest.mark.parametrize("width", [4, 1 << 20])
def test_top_n_by_id(spark, rows, n, width):
    got = ordering.top_n_by_id(rows, ["k"], n, width=width)
    want = rows.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy(F.desc("id"))).cast("int"))
    want = want.where(F.col("rank") <= n)
    assert_same_rows(got.select("id", "rank").collect(), want.select("id", "rank").collect())


@pytest.mark.parametrize("block_rows,width", [(100, 1000), (137, 1 << 20)])
def test_rolling_zscores_blocks(spark, data_dir, block_rows, width):
    import os

    from fleetpulse.operators import detector
    from fleetpulse.sources.tables import read_table

    p = read_table(spark, os.path.join(data_dir, "odd"), "processed_logs")
    got = detector.rolling_zscores(p, block_rows=block_rows, id_block_width=width)
    want = detector.rolling_zscores(p)
    cols = got.columns
    assert_same_rows(got.collect(), want.select(*cols).collect(), cols, {c: 1e-9 for c in cols})


@pytest.mark.parametrize("n", [1, 7, 400, 10000])
@pytest.mark.parametrize("width", [3, 1 << 20])
def test_global_lowest_ids(spark, rows, n, width):
    got = ordering.top_n_by_id(rows, [], n, width=width, descending=False)
    want = rows.orderBy("id").limit(n)
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in want.collect())
    ranks = sorted((r.rank, r.id) for r in got.collect())
    assert [r for r, _ in ranks] == list(range(1, len(ranks) + 1))
    assert [i for _, i in ranks] == sorted(i for _, i in ranks)


def test_global_position_counts_over_ranges(spark):
    rows = [(i * 7919 % 1000, i) for i in range(1000)] + [(None, -1)] + [(5, -2)] * 500
    d = spark.createDataFrame(rows, "k long, v long").repartition(5)
    got = ordering.global_position(d, ["k"], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 1502))
    assert [r.k for r in got] == sorted([r[0] for r in rows], key=lambda k: (k is not None, k or 0))
    assert ordering.global_position(d.limit(0), ["k"]).count() == 0
