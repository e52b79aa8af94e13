"""A study over one folder of inputs: the shared, materialised intermediates.

Most results derive from the same master table, model design and cross-validated
predictions. ``Study`` builds each of them once per Spark application, cuts its
lineage with a reliable checkpoint in the shared checkpoint folder (so a lost
executor recomputes from the checkpoint, not from the raw payloads) and hands the
same DataFrame to every job that needs it.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.functions import keyed_uniform
from ratingrift.operators import linear
from ratingrift.operators.prepare import (
    MODEL_FEATURES,
    category_levels,
    column_medians,
    dummy_columns,
    dummy_names,
)
from ratingrift.operators.quantiles import exact_quantiles
from ratingrift.plans.master import build_master, unrated_firms
from ratingrift.session import ensure_checkpoint_dir
from ratingrift.sources.fundamentals import latest_fundamentals
from ratingrift.sources.ratings import latest_ratings
from ratingrift.sources.tables import Tables, input_version
from ratingrift.sources.universe import universe
from ratingrift.sources.vendor import REQUIRED_SCORES, latest_vendor_ratings

TARGET = "esg_total"

# Models in declared order; ties in out-of-fold R2 go to the earlier one.
MODEL_ORDER = ["ridge", "random_forest", "boosted_trees"]

QUINTILE_LABELS = ["Q1 (most under-rated)", "Q2", "Q3", "Q4", "Q5 (most over-rated)"]


def freeze(df: DataFrame) -> DataFrame:
    """Materialise and cut lineage with a reliable checkpoint (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fold_columns(ticker_col: str = "ticker", k: int = 5) -> list:
    """Outer and inner fold from keyed uniforms of the ticker text: partition-independent."""
    return [F.floor(F.lit(float(k)) * keyed_uniform("fold", F.col(ticker_col))).cast("int").alias("fold"),
            F.floor(F.lit(float(k)) * keyed_uniform("inner", F.col(ticker_col))).cast("int").alias("inner_fold")]


class Study:
    """Intermediates of the rating-inconsistency study over one input folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)

    # ---- ingestion -------------------------------------------------------------------
    @property
    def universe(self) -> DataFrame:
        return universe(self.tables.constituents)

    @property
    def ratings(self) -> DataFrame:
        return latest_ratings(self.tables.rating_payloads)

    @property
    def fundamentals(self) -> DataFrame:
        return latest_fundamentals(self.tables.fundamental_payloads)

    @cached_property
    def master(self) -> DataFrame:
        return freeze(build_master(self.ratings, self.fundamentals, self.universe))

    @cached_property
    def master_rows(self) -> int:
        return self.master.count()

    @cached_property
    def sectors(self) -> list[str]:
        return category_levels(self.master, "sector")

    # ---- in-sample baseline ----------------------------------------------------------
    @cached_property
    def baseline(self):
        from ratingrift.operators.baseline import baseline_ridge
        return baseline_ridge(self.master, TARGET)

    @property
    def baseline_guard(self) -> dict:
        return self.baseline.guard

    @property
    def baseline_scores(self) -> DataFrame:
        return self.baseline.scores

    # ---- model design ----------------------------------------------------------------
    @cached_property
    def model_medians(self) -> dict[str, float]:
        return column_medians(self.master, MODEL_FEATURES)

    @cached_property
    def feature_names(self) -> list[str]:
        return MODEL_FEATURES + dummy_names(self.sectors)

    def features(self) -> list:
        """Model inputs ``_x0..`` of rows with the master table's columns: imputed fundamentals and sector dummies."""
        med = self.model_medians
        xs = [F.coalesce(F.col(c).cast("double"), F.lit(med[c])) for c in MODEL_FEATURES]
        return [x.alias(f"_x{i}") for i, x in enumerate(xs + dummy_columns("sector", self.sectors))]

    @cached_property
    def design(self) -> DataFrame:
        """Wide design: ticker, identity, target, folds and features ``_x0..`` (imputed)."""
        raw_null = [F.col(c).isNull().alias(f"_n{i}") for i, c in enumerate(MODEL_FEATURES)]
        df = self.master.select(
            "ticker", "company", "sector", F.col(TARGET).cast("double").alias(TARGET),
            F.coalesce(F.col("beta"), F.lit(1.0)).alias("beta_or_one"),
            *fold_columns(), *self.features(), *raw_null)
        return freeze(df)

    @property
    def x_cols(self) -> list[str]:
        return [f"_x{i}" for i in range(len(self.feature_names))]

    @cached_property
    def design_affine(self) -> linear.Affine:
        return linear.rough_affine(self.design, self.x_cols)

    def scaled_x(self) -> list:
        return [self.design_affine.column(c, j) for j, c in enumerate(self.x_cols)]

    @cached_property
    def cv_cells(self) -> dict[tuple, np.ndarray]:
        return linear.cell_moments(self.design, ["fold", "inner_fold"], self.scaled_x(),
                                   F.col(TARGET))

    @cached_property
    def ridge_folds(self) -> list[linear.FoldResult]:
        return linear.ridge_cv(self.cv_cells, len(self.x_cols))

    @cached_property
    def ridge_all(self) -> linear.FoldResult:
        return linear.ridge_full(self.cv_cells, len(self.x_cols))

    @cached_property
    def all_firm_moments(self) -> tuple[np.ndarray, np.ndarray]:
        """All-firm mean and population sd of each design column (zero sd reported as 1)."""
        p = len(self.x_cols)
        m = sum(self.cv_cells.values())
        _, mx, _, cxx, _, _ = linear.centered(m, p)
        var = np.diag(cxx) / m[0, 0]
        aff = self.design_affine
        mean = aff.shift + aff.scale * mx
        sd = aff.scale * np.sqrt(np.clip(var, 0.0, None))
        sd[var <= 1e-12] = 1.0
        return mean, sd

    @cached_property
    def cv_cells_total_mean_y(self) -> float:
        m = sum(self.cv_cells.values())
        return float(m[0, -1] / m[0, 0])

    @cached_property
    def ridge_design(self) -> DataFrame:
        """The design with each firm's out-of-fold ridge prediction and the penalty behind it.

        Written once, without the constraints that Spark derives from it: the prediction is one long expression, and
        carrying it along takes minutes in the planning of all that builds on it.
        """
        res = self.ridge_folds
        alpha = None
        for r in res:
            cond = F.col("fold") == F.lit(r.fold)
            alpha = F.when(cond, F.lit(r.alpha)) if alpha is None else alpha.when(cond, F.lit(r.alpha))
        pred = linear.per_fold_prediction(res, "fold", self.scaled_x())
        conf, key = self.spark.conf, "spark.sql.constraintPropagation.enabled"
        before = conf.get(key)
        conf.set(key, "false")
        try:
            return freeze(self.design.select("*", alpha.alias("alpha"), pred.alias("pred_ridge")))
        finally:
            conf.set(key, before)

    @property
    def ridge_oof(self) -> DataFrame:
        return self.ridge_design.select("ticker", "fold", "alpha", "pred_ridge")

    # ---- scored table ----------------------------------------------------------------
    @cached_property
    def scored(self) -> DataFrame:
        """Out-of-fold inconsistency with z-score and quintile, plus imputed features."""
        base = self.ridge_design.withColumn("inconsistency", F.col(TARGET) - F.col("pred_ridge"))
        st = base.agg(F.avg("inconsistency").alias("m"), F.stddev_samp("inconsistency").alias("s"))
        edges = exact_quantiles(base, [], "inconsistency", [0.2, 0.4, 0.6, 0.8]).collect()
        m_s = st.collect()[0]
        e = [edges[0][f"q_{i}"] for i in range(4)] if edges else [None] * 4
        if edges and len(set(e)) < 4:
            raise ValueError(f"quintile edges are not distinct: {e}")
        z = (F.col("inconsistency") - F.lit(m_s["m"])) / F.lit(m_s["s"]) if m_s["s"] else F.lit(None).cast("double")
        bucket = F.lit(1)
        for edge in e:
            if edge is not None:
                bucket = bucket + F.when(F.lit(float(edge)) < F.col("inconsistency"), 1).otherwise(0)
        labels = F.create_map(*sum([[F.lit(i + 1), F.lit(lab)] for i, lab in enumerate(QUINTILE_LABELS)], []))
        feats = [F.col(f"_x{i}").alias(c) for i, c in enumerate(MODEL_FEATURES)]
        out = base.select(
            "ticker", "company", "sector", TARGET, F.col("pred_ridge").alias("best_pred"),
            "inconsistency", z.alias("inconsistency_z"), bucket.cast("int").alias("inconsistency_quintile"),
            F.element_at(labels, bucket.cast("int")).alias("quintile_label"), *feats,
            *[F.col(c) for c in self.x_cols[len(MODEL_FEATURES):]], "beta_or_one", "fold")
        return freeze(out)

    # ---- tree ensembles and comparisons --------------------------------------------
    @cached_property
    def folds_present(self) -> list[int]:
        return sorted(r.fold for r in self.ridge_folds)

    @cached_property
    def bin_cuts(self) -> list[np.ndarray]:
        """Where the tree ensembles cut each feature into bins."""
        from ratingrift.operators import boosting
        return boosting.design_cuts(self.design, self.x_cols, TARGET)

    @cached_property
    def forest_oof(self) -> DataFrame:
        from ratingrift.operators import trees
        oof = trees.out_of_fold(self.design, self.x_cols, TARGET, trees.forest, "pred_random_forest",
                                self.folds_present, cuts=self.bin_cuts)
        return freeze(oof)

    @cached_property
    def boosted_oof(self) -> DataFrame:
        from ratingrift.operators import trees
        from ratingrift.operators.boosting import Boosted
        model = Boosted(self.design, self.x_cols, TARGET, self.folds_present, trees.boosted(), cuts=self.bin_cuts)
        return freeze(model.predictions("pred_boosted_trees"))

    def fit_ensembles(self) -> None:
        """Fit the forest and the boosted trees side by side: independent Spark jobs
        over the same frozen design, so neither waits for the other's small tasks."""
        from concurrent.futures import ThreadPoolExecutor

        _ = self.design, self.folds_present, self.bin_cuts
        with ThreadPoolExecutor(max_workers=2) as pool:
            for f in [pool.submit(lambda: self.forest_oof), pool.submit(lambda: self.boosted_oof)]:
                f.result()

    @cached_property
    def model_comparison(self) -> DataFrame:
        from ratingrift.operators.validation import regression_metrics
        self.fit_ensembles()
        y = self.design.select("ticker", TARGET)
        parts = [
            regression_metrics(self.ridge_design, TARGET, "pred_ridge", "ridge"),
            regression_metrics(y.join(self.forest_oof, "ticker"), TARGET, "pred_random_forest",
                               "random_forest"),
            regression_metrics(y.join(self.boosted_oof, "ticker"), TARGET, "pred_boosted_trees",
                               "boosted_trees"),
        ]
        out = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return freeze(out)

    @cached_property
    def best_model(self) -> tuple[str, float]:
        rows = {r["model"]: r["r2"] for r in self.model_comparison.collect()}
        best, best_r2 = None, None
        for name in MODEL_ORDER:
            r2 = rows.get(name)
            if r2 is not None and (best_r2 is None or r2 > best_r2):
                best, best_r2 = name, r2
        return best, best_r2

    @cached_property
    def prediction_table(self) -> DataFrame:
        best = self.best_model[0]
        preds = (self.ridge_design.select("ticker", "company", "sector", TARGET, "pred_ridge")
                 .join(self.forest_oof.select("ticker", "pred_random_forest"), "ticker", "left")
                 .join(self.boosted_oof.select("ticker", "pred_boosted_trees"), "ticker", "left"))
        return freeze(preds.withColumn("best_pred", F.col(f"pred_{best}")))

    @cached_property
    def attributions(self) -> DataFrame:
        """The winning model, refitted on all firms, with each feature's part in each firm's prediction."""
        from ratingrift.operators import boosting, explain, trees
        name, _ = self.best_model
        if name == "random_forest" or name == "boosted_trees":
            if name == "random_forest":
                model = trees.refit(self.design, self.x_cols, TARGET, trees.forest, cuts=self.bin_cuts)
                arrays = explain.tree_arrays(model)
                predicted = model.transform(trees.assemble(self.design, self.x_cols, None)).withColumnRenamed("_pred", "prediction")
            else:
                model = boosting.Boosted(self.design, self.x_cols, TARGET, [boosting.NO_FOLD], trees.boosted(), cuts=self.bin_cuts)
                arrays = model.tree_arrays()
                predicted = self.design.join(model.predictions("prediction").drop("fold"), "ticker")
            found = explain.tree_shap_frame(predicted, "ticker", self.x_cols, self.feature_names, arrays, "prediction")
            base = explain.base_value(arrays)
        else:
            fit, (mean, sd) = self.ridge_all, self.all_firm_moments
            predicted = self.design.withColumn("prediction", linear.linear_prediction(fit.intercept, fit.beta, self.scaled_x()))
            found = explain.linear_shap(predicted, "ticker", self.x_cols, self.feature_names, fit.coef_std, mean, sd, ["prediction"])
            base = self.cv_cells_total_mean_y
        return freeze(found.select("ticker", "feature", F.lit(name).alias("model"), "shap",
                                   F.lit(base).alias("base_value"), "prediction"))

    def unrated_predictions(self) -> DataFrame:
        """What the ridge refitted on all rated firms predicts for firms with fundamentals but no rating."""
        firms = unrated_firms(self.ratings, self.fundamentals, self.universe)
        predicted = linear.linear_prediction(self.ridge_all.intercept, self.ridge_all.beta, self.scaled_x())
        return firms.select("ticker", "company", "sector", *self.features()).select(
            "ticker", "company", "sector", predicted.alias("esg_predicted"))

    def scored_public(self) -> DataFrame:
        cols = ["ticker", "company", "sector", TARGET, "best_pred", "inconsistency", "inconsistency_z",
                "inconsistency_quintile", "quintile_label"] + MODEL_FEATURES
        return self.scored.select(*cols)


class VendorStudy(Study):
    """The same study with the scores of vendor files in place of the provider's.

    ``files`` holds their lines; by default, these are the stored ones of the input folder.
    """

    def __init__(self, spark: SparkSession, root: str, files: DataFrame | None = None):
        super().__init__(spark, root)
        self.files = self.tables.vendor_files if files is None else files

    @property
    def ratings(self) -> DataFrame:
        return latest_vendor_ratings(self.files, self.tables.constituents).select(
            "ticker", *REQUIRED_SCORES, "controversy")


_STUDIES: dict[tuple[str, str], tuple[str, Study]] = {}


def study(spark: SparkSession, root: str) -> Study:
    """The study of ``root`` for this Spark application, reused until a file of its input tables changes."""
    key, version = (spark.sparkContext.applicationId, root), input_version(spark, root)
    if key not in _STUDIES or _STUDIES[key][0] != version:
        _STUDIES[key] = version, Study(spark, root)
    return _STUDIES[key][1]


def forget_studies(spark: SparkSession) -> None:
    """Drop this application's cached studies, so the next job rebuilds from the inputs."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _STUDIES if k[0] == app]:
        del _STUDIES[key]
