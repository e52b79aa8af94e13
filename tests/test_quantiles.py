import numpy as np
import pytest

from ratingrift.operators.positions import average_ranks, global_positions
from ratingrift.operators.quantiles import exact_quantiles


def _expected(values, q):
    v = np.array([x for x in values if x is not None], float)
    return float(np.quantile(v, q)) if len(v) else None


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_quantiles_match_numpy(spark, partitions):
    rng = np.random.default_rng(7)
    groups = {"a": list(rng.normal(size=500)), "b": [1.0, 2.0, 4.0, 9.0, None],
              "ties": [3.0] * 300 + [1.0] * 5 + list(rng.normal(size=40)), "one": [5.0]}
    rows = [(g, None if v is None else float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, num_partitions=partitions).collect()}
    for g, vals in groups.items():
        for i, q in enumerate(probs):
            assert got[g][f"q_{i}"] == pytest.approx(_expected(vals, q), rel=1e-12, abs=1e-12), (g, q)


def test_fixture_quartiles(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 2.0, 4.0, 9.0, None]], "v double")
    r = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75]).collect()[0]
    assert (r["q_0"], r["q_1"], r["q_2"]) == (1.75, 3.0, 5.25)


def test_global_positions_and_average_ranks(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 20, size=400)
    df = spark.createDataFrame([(int(i), int(i % 3), float(v)) for i, v in enumerate(vals)], "id long, g int, v double")
    pos = {r["id"]: r["position"] for r in global_positions(df, ["g"], ["v", "id"], num_partitions=7).collect()}
    import pandas as pd
    pdf = pd.DataFrame({"id": range(400), "g": [i % 3 for i in range(400)], "v": vals})
    pdf["exp"] = pdf.sort_values(["v", "id"]).groupby("g").cumcount() + 1
    assert all(pos[i] == e for i, e in zip(pdf["id"], pdf["exp"]))
    ranks = {r["id"]: r["rank"] for r in average_ranks(df, ["g"], "v", num_partitions=5).collect()}
    pdf["rk"] = pdf.groupby("g")["v"].rank(method="average")
    assert all(ranks[i] == pytest.approx(e) for i, e in zip(pdf["id"], pdf["rk"]))
