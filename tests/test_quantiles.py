import random

from fleetpulse.operators.quantiles import order_statistics


def test_equals_sorting(spark):
    rng = random.Random(9)
    values = {
        "spread": [rng.lognormvariate(0, 9) for _ in range(3000)],
        "tied": [rng.choice([0.1, 0.1 + 1e-17, 0.2, 0.30000000000000004, 0.3]) for _ in range(3000)],
        "single": [7.0],
        "close": [1 + i * 2.220446049250313e-16 for i in range(500)],
    }
    rows = [(g, v, 1) for g, vs in values.items() for v in vs] + [("tied", None, 1), ("tied", float("nan"), 1), ("no", None, 1)]
    df = spark.createDataFrame(rows, "g string, v double, _bin int").repartition(4)
    for bins in (2, 4096):
        ranks = {g: rng.randint(1, len(vs)) for g, vs in values.items()}
        assert order_statistics(df, "g", "v", ranks, bins) == {g: sorted(values[g])[n - 1] for g, n in ranks.items()}
    assert order_statistics(df.limit(0), "g", "v", {"a": 1}) == {}
