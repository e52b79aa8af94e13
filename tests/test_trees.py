"""Out-of-fold tree ensembles: a firm's own target never reaches its prediction, and
forest predictions stay inside the range of the targets they were trained on."""

import numpy as np

from ratingrift.operators import trees


def _design(spark, y_override=None):
    # Made-up firms for the test: three features, a noisy linear target, five folds.
    rng = np.random.default_rng(7)
    n = 120
    x = rng.normal(size=(n, 3))
    y = 20 + 3 * x[:, 0] - 2 * x[:, 1] + rng.normal(scale=0.5, size=n)
    if y_override:
        for i, v in y_override.items():
            y[i] = v
    rows = [(f"T{i:03d}", int(i % 5), float(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "ticker string, fold int, y double, _x0 double, _x1 double, _x2 double")


def test_own_target_does_not_reach_prediction(spark):
    factory = lambda: trees.forest(numTrees=15)
    xs = ["_x0", "_x1", "_x2"]
    a = {r["ticker"]: r["p"] for r in trees.out_of_fold(_design(spark), xs, "y", factory, "p",
                                                         [0, 1, 2, 3, 4]).collect()}
    b = {r["ticker"]: r["p"] for r in trees.out_of_fold(_design(spark, {3: 500.0}), xs, "y", factory, "p",
                                                         [0, 1, 2, 3, 4]).collect()}
    assert len(a) == 120
    assert a["T003"] == b["T003"]
    assert all(np.isfinite(v) for v in a.values())


def test_forest_prediction_within_training_range(spark):
    xs = ["_x0", "_x1", "_x2"]
    d = _design(spark)
    pdf = d.toPandas()
    out = trees.out_of_fold(d, xs, "y", lambda: trees.forest(numTrees=15), "p", [0, 1, 2, 3, 4]).toPandas()
    for _, r in out.iterrows():
        train = pdf[pdf["fold"] != r["fold"]]["y"]
        assert train.min() - 1e-9 <= r["p"] <= train.max() + 1e-9


def test_partitions_do_not_change_the_forest(spark):
    xs, factory = ["_x0", "_x1", "_x2"], lambda: trees.forest(numTrees=9)
    one, other = ({r["ticker"]: r["p"] for r in trees.out_of_fold(d, xs, "y", factory, "p", [0, 1, 2, 3, 4]).collect()}
                  for d in (_design(spark).repartition(1), _design(spark).orderBy("y").repartition(7)))
    assert one == other


def test_blocks_do_not_change_the_forest(spark, monkeypatch):
    xs, factory = ["_x0", "_x1", "_x2"], lambda: trees.forest(numTrees=9)
    found = []
    for rows in (500, 50):
        monkeypatch.setattr(trees, "BLOCK_ROWS", rows)
        found.append({r["ticker"]: r["p"] for r in trees.out_of_fold(_design(spark), xs, "y", factory, "p", [0, 1, 2, 3, 4]).collect()})
    assert found[0] == found[1]


def test_deeper_trees_take_no_more_jobs(spark):
    def jobs(depth: int) -> int:
        spark.sparkContext.setJobGroup(f"depth {depth}", "")
        trees.refit(_design(spark), ["_x0", "_x1", "_x2"], "y", lambda: trees.forest(numTrees=3, maxDepth=depth))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}"))

    try:
        assert jobs(2) == jobs(6) > 0
    finally:
        spark.sparkContext._jsc.clearJobGroup()


def test_first_split_is_the_best_of_all(spark):
    xs, d = ["_x0", "_x1", "_x2"], _design(spark)
    model = trees.refit(d, xs, "y", lambda: trees.forest(numTrees=1, maxDepth=1))
    pdf = d.selectExpr("*", "xxhash64(ticker) AS hash").toPandas()
    rows, times = trees.drawn(trees.Block(pdf["hash"].to_numpy().view(np.uint64), None, None, None), 0, 42)
    sample = pdf.iloc[np.repeat(rows, times.astype(int))]
    error = lambda part: ((part["y"] - part["y"].mean()) ** 2).sum()
    sides = [(sample[sample[c] <= cut], sample[sample[c] > cut]) for c, cuts in zip(xs, model.cuts) for cut in cuts]
    best = min((pair for pair in sides if min(map(len, pair)) >= 3), key=lambda pair: sum(map(error, pair)))
    np.testing.assert_allclose(model.trees.value[0, 0], [part["y"].mean() for part in best], rtol=1e-8)


def test_tree_shap_adds_up_to_prediction(spark):
    from ratingrift.operators import explain
    factory = lambda: trees.forest(numTrees=7, maxDepth=4)
    xs = ["_x0", "_x1", "_x2"]
    d = _design(spark)
    model = trees.refit(d, xs, "y", factory)
    arrays = explain.tree_arrays(model)
    base = explain.base_value(arrays)
    attr = explain.tree_shap_frame(d, "ticker", xs, xs, arrays).groupBy("ticker").sum("shap").toPandas()
    pred = model.transform(trees.assemble(d, xs, "y")).select("ticker", "_pred").toPandas()
    both = attr.merge(pred, on="ticker")
    assert len(both) == 120
    np.testing.assert_allclose(both["sum(shap)"] + base, both["_pred"], rtol=1e-6, atol=1e-6)


def _known(tree, node, x, known):
    """A tree's value for a row of which only some features are known: unknown splits average both ways."""
    if tree["left"][node] < 0:
        return tree["value"][node]
    ways = tree["left"][node], tree["right"][node]
    if tree["feature"][node] in known:
        return _known(tree, ways[int(x[tree["feature"][node]] > tree["threshold"][node])], x, known)
    return sum(_known(tree, w, x, known) * tree["cover"][w] for w in ways) / tree["cover"][node]


def test_tree_shap_is_the_mean_gain_over_all_orders(spark):
    from itertools import permutations

    from ratingrift.operators import explain
    xs = ["_x0", "_x1", "_x2"]
    d = _design(spark)
    arrays = explain.tree_arrays(trees.refit(d, xs, "y", lambda: trees.forest(numTrees=3, maxDepth=5)))
    x = np.array(d.select(*xs).limit(12).collect(), float)
    want = np.zeros((3, len(x)))
    orders = list(permutations(range(3)))
    for i, row in enumerate(x):
        for order in orders:
            for k, feature in enumerate(order):
                for t in arrays:
                    gain = _known(t, 0, row, order[: k + 1]) - _known(t, 0, row, order[:k])
                    want[feature, i] += t["weight"] * gain / len(orders)
    np.testing.assert_allclose(explain.tree_shap(x, arrays), want, rtol=1e-9, atol=1e-9)
    assert explain.tree_shap(x[:0], arrays).shape == (3, 0)
