"""Second-stage model jobs: design, folds, cross-validated ridge and trees, attributions
and the permutation test. Every job takes (spark, root) and returns a DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.operators import explain, linear, validation
from ratingrift.operators.correlation import pearson_matrix as _pearson
from ratingrift.operators.correlation import spearman_matrix as _spearman
from ratingrift.plans.study import MODEL_ORDER, TARGET, study
from ratingrift.session import scratch_path
from ratingrift.sources.files import write_table


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs per firm in long form: imputed fundamentals and sector dummies."""
    s = study(spark, root)
    names = s.feature_names
    n_raw = len([c for c in names if not c.startswith("sec_")])
    entries = []
    for i, name in enumerate(names):
        was_null = F.col(f"_n{i}") if i < n_raw else F.lit(False)
        entries.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("feature"),
                                F.col(f"_x{i}").alias("value"), was_null.alias("was_null")))
    return s.design.select("ticker", TARGET, F.explode(F.array(*entries)).alias("e")).select(
        "ticker", F.col("e.position").cast("int").alias("position"), "e.feature", "e.value", "e.was_null", TARGET)


def fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic outer and inner fold of every modelled firm, from keyed hashes."""
    return study(spark, root).design.select("ticker", "fold", "inner_fold")


def ridge_cv_oof(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold ridge predictions; the penalty is chosen by inner cross-validation."""
    return study(spark, root).ridge_oof


def ridge_cv_alphas(spark: SparkSession, root: str) -> DataFrame:
    """Chosen penalty and its inner cross-validated score for each outer fold."""
    rows = [(r.fold, r.n_train, r.n_test, float(r.alpha), float(r.inner_r2)) for r in study(spark, root).ridge_folds]
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, alpha double, inner_r2 double")


def ridge_oof_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Pooled out-of-fold R2, RMSE and MAE of the cross-validated ridge."""
    return validation.regression_metrics(study(spark, root).ridge_design, TARGET, "pred_ridge", "ridge")


def random_forest_oof(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold predictions of a 500-tree random forest trained on the other folds."""
    return study(spark, root).forest_oof.select("ticker", "fold", "pred_random_forest")


def boosted_trees_oof(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold predictions of 400-round gradient-boosted trees."""
    return study(spark, root).boosted_oof.select("ticker", "fold", "pred_boosted_trees")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold metrics of ridge, random forest and boosted trees in declared order."""
    order = F.create_map(*sum([[F.lit(m), F.lit(i)] for i, m in enumerate(MODEL_ORDER)], []))
    mc = study(spark, root).model_comparison
    return mc.orderBy(F.element_at(order, F.col("model")))


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The model with the highest out-of-fold R2 (ties to the earlier declared model)."""
    name, r2 = study(spark, root).best_model
    return spark.createDataFrame([(name, r2)], "model string, r2 double")


def prediction_table(spark: SparkSession, root: str) -> DataFrame:
    """Per firm: identity, target, each model's out-of-fold prediction and the best one's."""
    return study(spark, root).prediction_table


def ridge_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Ridge refitted on all firms: penalty, intercept and standardised coefficients."""
    s = study(spark, root)
    fit = s.ridge_all
    mean_y = s.cv_cells_total_mean_y
    rows = [("(intercept)", float(mean_y), float(fit.alpha))]
    rows += [(name, float(c), float(fit.alpha)) for name, c in zip(s.feature_names, fit.coef_std)]
    return spark.createDataFrame(rows, "feature string, coef double, alpha double")


def unrated_firm_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The rating to expect of each universe firm that has fundamentals but no provider rating, from the refitted ridge."""
    return study(spark, root).unrated_predictions()


def linear_shap(spark: SparkSession, root: str) -> DataFrame:
    """Per firm and feature attribution of the refitted ridge prediction."""
    s = study(spark, root)
    fit = s.ridge_all
    mean, sd = s.all_firm_moments
    return explain.linear_shap(s.design, "ticker", s.x_cols, s.feature_names, fit.coef_std, mean, sd)


def shap_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute attribution per feature, largest first."""
    return explain.mean_abs_importance(linear_shap(spark, root))


def top_features(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The k most important features by mean absolute attribution."""
    return explain.top_k(shap_importance(spark, root), k)


def best_model_attributions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The winning model refitted on all firms, explained firm by firm and feature by feature.

    base_value, the prediction when no feature is known, and a firm's shap values add up to its prediction. The
    features' mean absolute attributions are written as a table, largest first.
    """
    found = study(spark, root).attributions
    write_table(explain.mean_abs_importance(found), out_dir or scratch_path(spark, "best_model_importance", root))
    return found


def tree_shap(spark: SparkSession, root: str) -> DataFrame:
    """Path-dependent attributions of the refitted winning tree ensemble.

    When the linear model wins, no tree ensemble is explained and the table is empty.
    """
    s = study(spark, root)
    if s.best_model[0] == "ridge":
        return spark.createDataFrame([], "ticker string, model string, feature string, shap double")
    return s.attributions.select("ticker", "model", "feature", "shap")


def permutation_test(spark: SparkSession, root: str, reps: int = 200) -> DataFrame:
    """Permutation p-value of the cross-validated ridge R2 (whole nested CV per replicate)."""
    s = study(spark, root)
    observed = ridge_oof_metrics(spark, root).first()["r2"]
    perm = validation.permutation_cells(s.design, s.scaled_x(), reps)
    r2s = validation.permutation_r2(s.cv_cells, perm, len(s.x_cols))
    exceed = sum(1 for v in r2s.values() if v is not None and np.isfinite(v) and v >= observed)
    return spark.createDataFrame([(float(observed), int(reps), int(exceed), exceed / reps)],
                                 "observed_r2 double, reps int, exceed int, p_value double")


def residual_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman agreement of out-of-fold residuals between the three models."""
    preds = study(spark, root).prediction_table
    res = preds.select("ticker", *[(F.col(TARGET) - F.col(f"pred_{m}")).alias(m) for m in MODEL_ORDER])
    p = _pearson(res, MODEL_ORDER).select(F.col("col_a").alias("model_a"), F.col("col_b").alias("model_b"),
                                          F.col("corr").alias("pearson"))
    sp = _spearman(res, MODEL_ORDER, "ticker").select(F.col("col_a").alias("model_a"),
                                                      F.col("col_b").alias("model_b"), F.col("corr").alias("spearman"))
    return p.join(sp, ["model_a", "model_b"], "inner")
