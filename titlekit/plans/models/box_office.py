"""Linear models of film revenue and profitability. Each scores every film that has a budget."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    when,
)

from titlekit.functions.names import distinct_names
from titlekit.operators.skew import lookup_join
from titlekit.operators.split_window import RunningSum, SplitWindow
from titlekit.plans.models.holdout import IS_TEST, IS_TRAIN, subset
from titlekit.settings import MIN_PLAUSIBLE_MUSD
from titlekit.sources.scratch import StagedTable, stage_table
from titlekit.sources.tables import film_catalog

log = logging.getLogger(__name__)

_PRE_RELEASE_FEATURES = {
    "log_budget": f"ln(if(budget_musd >= {MIN_PLAUSIBLE_MUSD}, budget_musd, NULL))",
    "in_franchise": "int(belongs_to_collection IS NOT NULL)",
    "decades_after_2000": "(year(release_date) - 2000) / 10",
    "log_runtime": "ln(runtime)",
    "log_cast_size": "log1p(cast_size)",
}
_AUDIENCE_FEATURES = {
    "log_votes": "log1p(vote_count)",
    "log_popularity": "log1p(popularity)",
    "rating": "vote_average",
}

_CATEGORICAL_FEATURES = ["genre", "language"]
_PROBABILITY_EXPR = "1 / (1 + exp(-prediction))"
_RIDGE_PENALTY = 0.01

# Smoothing weight that shrinks the effects of rare categories towards zero.
_TAG_PRIOR = 2.0

# Clip log revenue so that extreme predictions stay finite and positive after exp().
_LOG_REVENUE_BOUND = 700


def estimate_revenue(catalog: DataFrame) -> tuple[DataFrame, dict[str, float | None]]:
    """Return each film's ``predicted_revenue_musd`` and the test errors of the model and a constant baseline.

    Fits a ridge regression of log revenue on budget, genre and audience features. Errors are RMSE on
    the log scale.
    """
    examples = _build_examples(
        catalog, {**_PRE_RELEASE_FEATURES, **_AUDIENCE_FEATURES}, "ln(revenue_musd)"
    )
    baseline = lit(examples.metrics["mean_label"]).cast("double")
    if examples.metrics["labels_vary"]:
        scored = _fit_and_score(
            examples.rows,
            LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"),
            "prediction",
            "1",
        )
    else:
        scored = examples.rows.withColumn(
            "prediction", coalesce(baseline, "log_budget")
        )

    predictions = {"error": col("prediction"), "baseline_error": baseline}
    rmse_cols = [
        sqrt(avg((pred - col("label")) ** 2)).alias(name)
        for name, pred in predictions.items()
    ]
    revenue_sql = (
        f"exp(greatest(least(prediction, {_LOG_REVENUE_BOUND}), -{_LOG_REVENUE_BOUND}))"
    )
    estimates = scored.selectExpr(
        "id", "subset", f"{revenue_sql} AS predicted_revenue_musd"
    )
    return estimates, scored.filter(IS_TEST).select(rmse_cols).first().asDict()


def estimate_profit_chance(catalog: DataFrame) -> DataFrame:
    """Predict each film's ``profit_probability`` by logistic regression on pre-release features."""
    examples = _build_examples(
        catalog, _PRE_RELEASE_FEATURES, "revenue_musd > budget_musd"
    )
    if examples.metrics["labels_vary"]:
        estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
        scored = _fit_and_score(
            examples.rows,
            estimator,
            _PROBABILITY_EXPR,
            f"{_PROBABILITY_EXPR} * (1 - {_PROBABILITY_EXPR})",
        )
        probability = expr(_PROBABILITY_EXPR)
    else:
        scored = examples.rows
        probability = coalesce(lit(examples.metrics["mean_label"]), lit(0.5))
    return scored.select(
        "id",
        "subset",
        expr("label = 1 AS profitable"),
        probability.alias("profit_probability"),
    )


def area_under_roc(scored: DataFrame, label: str, probability: str) -> float | None:
    """Compute ROC AUC from exact ranks. A tie between a positive and a negative row counts as half."""
    counts = scored.groupBy(col(probability).alias("score")).agg(
        expr(f"double(count_if({label})) AS positives"),
        expr(f"double(count_if(NOT {label})) AS negatives"),
    )
    scores = stage_table(counts).rows
    ranked = SplitWindow(scores, ["score"]).add(
        scores, not_above=RunningSum("negatives")
    )
    u_statistic = "sum(positives * (not_above - negatives / 2))"
    return ranked.selectExpr(
        f"try_divide({u_statistic}, sum(positives) * sum(negatives))"
    ).first()[0]


def _build_examples(
    catalog: DataFrame, features: Mapping[str, str], label: str
) -> StagedTable:
    """Stage the label and features of each film with a budget. Missing numeric values are imputed as 0 and flagged."""
    numeric_exprs = [
        f"coalesce(double({sql}), 0) AS {name}" for name, sql in features.items()
    ]
    missing_flags = [
        f"double({sql} IS NULL) AS {name}_unknown" for name, sql in features.items()
    ]
    categories = {
        "genre": distinct_names("genres"),
        "language": expr("array(coalesce(original_language, ''))"),
    }
    films = catalog.filter("budget_musd > 0").withColumns(
        {"label": expr(f"double({label})"), **categories}
    )
    return stage_table(
        films.select("*", subset("label IS NOT NULL")).selectExpr(
            "id", "subset", "label", *categories, *numeric_exprs, *missing_flags
        ),
        mean_label=expr(f"avg(if({IS_TRAIN}, label, NULL))"),
        labels_vary=expr(
            f"min(if({IS_TRAIN}, label, NULL)) < max(if({IS_TRAIN}, label, NULL))"
        ),
    )


def _fit_and_score(
    examples: DataFrame, estimator: Estimator, inverse_link: str, curvature: str
) -> DataFrame:
    """Fit a two-stage model on the training set and return all examples with its linear ``prediction``.

    Genres and languages are target-encoded, which works at any cardinality: a category's effect is its smoothed mean
    training residual from a first fit on the numeric features. Each film's summed effects become features of the
    second fit. ``inverse_link`` is SQL for the expected label given a prediction; ``curvature`` is its derivative.
    """
    residual_exprs = [
        f"if({IS_TRAIN}, label - {inverse_link}, 0) AS residual",
        f"if({IS_TRAIN}, {curvature}, 0) AS curvature",
    ]
    residuals = _fit_linear_model(examples, estimator).selectExpr(
        "id", *_CATEGORICAL_FEATURES, *residual_exprs
    )
    exploded = residuals.unpivot(
        ["id", "residual", "curvature"], _CATEGORICAL_FEATURES, "facet", "tag"
    ).withColumn("tag", explode("tag"))
    effect = F.sum("residual") / (F.sum("curvature") + _TAG_PRIOR)
    effects = stage_table(exploded.groupBy("facet", "tag").agg(effect.alias("effect")))
    effect_sums = {
        f"{feature}_effect": F.sum(when(col("facet") == feature, col("effect")))
        for feature in _CATEGORICAL_FEATURES
    }
    encoded = lookup_join(exploded, effects, ["facet", "tag"], "id")
    film_effects = encoded.groupBy("id").agg(
        *[total.alias(name) for name, total in effect_sums.items()]
    )
    return _fit_linear_model(
        stage_table(
            examples.join(film_effects, "id", "left").fillna(0.0, list(effect_sums))
        ).rows,
        estimator,
    )


def _fit_linear_model(examples: DataFrame, estimator: Estimator) -> DataFrame:
    """Fit the model and add ``prediction`` as a SQL expression, so scoring needs no vectors or model serialisation."""
    feature_cols = [
        name
        for name in examples.columns
        if name not in ("id", "subset", "label", *_CATEGORICAL_FEATURES)
    ]
    model = estimator.fit(
        examples.filter(IS_TRAIN).select(
            "label", array_to_vector(array(*feature_cols)).alias("features")
        )
    )
    terms = [
        f"{name} * {weight!r}D"
        for name, weight in zip(feature_cols, model.coefficients.toArray().tolist())
    ]
    return examples.withColumn("prediction", expr(" + ".join(terms)) + model.intercept)


def revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for the films in ``film_catalog``, mainly to fill in missing values."""
    estimates, errors = estimate_revenue(film_catalog(spark, data_dir))
    log.info(
        "Test error in log revenue: %(error)s; of the baseline: %(baseline_error)s",
        errors,
    )
    return estimates


def profit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each film in ``film_catalog`` earns more than its budget."""
    predictions = estimate_profit_chance(film_catalog(spark, data_dir))
    auc = area_under_roc(
        predictions.filter(IS_TEST), "profitable", "profit_probability"
    )
    log.info("Area under the ROC curve on the test films: %s", auc)
    return predictions
