"""Isolation forests on made-up readings."""

import numpy as np
import pytest

from fleetpulse.functions.rules import METRICS
from fleetpulse.operators.forest import expected_depth, grow_forest, isolation_scores, score_unusual_readings

SCHEMA = "id long, device_id long, " + ", ".join(f"{m} double" for m in METRICS)


def one_tree_depth(rows, x, rng, depth, limit):
    """Depth of a row's leaf in a tree grown split by split."""
    spread = np.flatnonzero(rows.max(axis=0) > rows.min(axis=0))
    if depth == limit or not len(spread):
        return depth + float(expected_depth(len(rows)))
    m = rng.choice(spread)
    cut = rng.uniform(rows[:, m].min(), rows[:, m].max())
    return one_tree_depth(rows[(rows[:, m] > cut) == (x[m] > cut)], x, rng, depth + 1, limit)


def test_expected_depth():
    assert expected_depth([1, 2, 3, 256]).tolist() == pytest.approx([0, 1, 5 / 3, 2 * sum(1 / i for i in range(1, 256)) - 510 / 256])


@pytest.mark.parametrize("size", [2, 7, 100, 1000])
def test_scores_near_those_of_trees_grown_one_by_one(size):
    rng = np.random.default_rng(size)
    data = np.round(rng.normal(size=(size, 3)), 1)
    data[0] = 9.0
    drawn = min(256, size)
    got = isolation_scores(data[:6], grow_forest(data, 400), drawn)
    limit = int(np.ceil(np.log2(drawn)))
    for x, score in zip(data[:6], got, strict=False):
        depths = [one_tree_depth(data[rng.choice(size, drawn, replace=False)], x, rng, 0, limit) for _ in range(400)]
        assert score == pytest.approx(2 ** (-np.mean(depths) / float(expected_depth(drawn))), abs=0.03)


def test_missing_metrics_single_readings_and_blocks(spark):
    rng = np.random.default_rng(3)
    rows = [(i, None if i % 2 else 5, *np.round(rng.normal(size=4), 1).tolist(), None) for i in range(400)]
    rows += [(1000, 5, 99.0, -99.0, 99.0, 99.0, None), (1001, 5, None, float("nan"), None, None, None), (1002, 9, 1.0, 1.0, 1.0, 1.0, 1.0)]
    rows += [(2000 + i, *rows[0][1:]) for i in range(3)] + [(3000 + i, 8, None, None, None, None, None) for i in range(2)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r.score for r in score_unusual_readings(df, block_rows=50).collect()}
    assert set(got) == {r[0] for r in rows}
    assert got[1002] is None and got[3000] == got[3001] == 0.5
    assert got[0] == got[2000] == got[2001] == got[2002]
    assert max((s, i) for i, s in got.items() if s)[1] == 1000 and got[1001] < 0.5
    whole = {r.id: r.score for r in score_unusual_readings(df).collect()}
    assert whole == got
    assert score_unusual_readings(df.limit(0)).count() == 0
