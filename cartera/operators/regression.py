"""Additive regression models with one effect per level of each categorical feature.

Effects are stored in DataFrames, so categorical features can have any cardinality. Each iteration
computes per-level updates with an aggregation, joins them back, and fits their step sizes together
with the numeric coefficients in one low-dimensional Newton step. Only the gradient and Hessian for
that step are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    get,
    lit,
    posexplode,
)

from cartera.functions.amounts import or_zero
from cartera.storage.scratch import Scratch, stage

_MAX_ITERATIONS = 12
# Stop when an iteration reduces the loss by less than this fraction of the initial loss.
_TOLERANCE = 1e-3
# Pseudo-count of zero-residual examples added to each level, which damps updates for rare levels.
_PRIOR_WEIGHT = 1.0


@dataclass(frozen=True)
class RegressionModel:
    """An ``intercept``, numeric feature ``slopes``, and ``effects`` by category and level."""

    intercept: float | None
    slopes: Mapping[str, float] = field(default_factory=dict)
    categories: Sequence[str] = ()
    effects: DataFrame | None = None
    binomial: bool = False

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``; it is null only if the training set was empty."""
        joined, effect_cols = _with_effects(df, self.effects, self.categories)
        margin = _weighted_sum(
            self.intercept, {**self.slopes, **dict.fromkeys(effect_cols, 1.0)}
        )
        return joined.select(
            *df.columns, _inverse_link(margin, self.binomial).alias(output_col)
        )


def fit_regression(
    train_df: DataFrame,
    label_col: str,
    *,
    categories: Sequence[str],
    numbers: Sequence[str] = (),
    family: str = "gaussian",
) -> RegressionModel:
    """Fit a linear regression, or a logistic regression on a 0/1 label if ``family="binomial"``.

    ``categories`` names the categorical features; null is treated as a level, and unseen levels
    have zero effect. ``numbers`` names the numeric features, which must not be null.

    Examples with identical features are aggregated into one weighted row, which gives the same
    fit. The full dataset is therefore read once, and the iterations run on a table that barely
    grows with it.
    """
    binomial = {"gaussian": False, "binomial": True}[family]
    weighted_df = train_df.groupBy(*categories, *numbers).agg(
        avg(label_col).alias("_label"), F.count("*").alias("_weight")
    )
    with Scratch(train_df.sparkSession) as scratch:
        weighted_df = scratch.stage(weighted_df)
        min_label, max_label, count, label_sum, sum_squares = weighted_df.selectExpr(
            "min(_label)",
            "max(_label)",
            "sum(_weight)",
            "sum(_weight * _label)",
            "sum(_weight * _label * _label)",
        ).first()
        if min_label == max_label:
            return RegressionModel(min_label)

        mean = label_sum / count
        initial_loss = (sum_squares - label_sum * mean) / (
            mean * (1 - mean) if binomial else 1
        )
        intercept = float(np.log(mean / (1 - mean))) if binomial else mean
        slopes, effects = dict.fromkeys(numbers, 0.0), None
        weighted_df = weighted_df.withColumn("_margin", lit(intercept))
        for _ in range(_MAX_ITERATIONS):
            updates = scratch.stage(
                _compute_level_updates(weighted_df, categories, binomial)
            )
            weighted_df, update_cols = _with_effects(weighted_df, updates, categories)
            features = [*numbers, *update_cols]
            weighted_df, intercept_delta, coefs, gain = _newton_step(
                weighted_df, features, binomial, scratch
            )
            weighted_df = weighted_df.drop(*update_cols)

            intercept += intercept_delta
            slopes = {name: slope + coefs[name] for name, slope in slopes.items()}
            step_size = get(lit([coefs[name] for name in update_cols]), "category")
            scaled_updates = updates.withColumn("effect", col("effect") * step_size)
            effects = (
                scaled_updates if effects is None else effects.union(scaled_updates)
            )
            if gain <= _TOLERANCE * initial_loss:
                break
        effects = stage(
            effects.groupBy("category", "level").agg(F.sum("effect").alias("effect"))
        )
    return RegressionModel(intercept, slopes, categories, effects, binomial)


def _inverse_link(margin: Column, binomial: bool) -> Column:
    return 1 / (1 + exp(-margin)) if binomial else margin


def _negative_gradient_and_hessian(binomial: bool) -> tuple[Column, Column]:
    """Return the negative gradient and Hessian of a row's loss with respect to its margin."""
    prediction = _inverse_link(col("_margin"), binomial)
    weight = col("_weight")
    variance = prediction * (1 - prediction) if binomial else lit(1.0)
    return weight * (col("_label") - prediction), weight * variance


def _level(category: str) -> Column:
    """Encode a categorical value as a non-null string."""
    return coalesce(concat(lit("="), col(category).cast("string")), lit(""))


def _compute_level_updates(
    df: DataFrame, categories: Sequence[str], binomial: bool
) -> DataFrame:
    """Compute a damped Newton update for each level's effect, holding everything else fixed."""
    neg_grad, hess = _negative_gradient_and_hessian(binomial)
    levels = posexplode(array(*map(_level, categories))).alias("category", "level")
    update = F.sum(neg_grad) / (F.sum(hess) + _PRIOR_WEIGHT)
    return (
        df.select("*", levels).groupBy("category", "level").agg(update.alias("effect"))
    )


def _with_effects(
    df: DataFrame, effects: DataFrame | None, categories: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add one effect column per categorical feature; return the result and the new column names.

    The effects are staged, so Spark broadcasts them if they are small and otherwise splits skewed
    partitions.
    """
    effect_cols = [f"_{category}_effect" for category in categories]
    for index, (category, name) in enumerate(zip(categories, effect_cols)):
        lookup = effects.filter(col("category") == index).select("level", "effect")
        joined = df.join(
            lookup.toDF("_level", name), _level(category) == col("_level"), "left"
        )
        df = joined.drop("_level").withColumn(name, or_zero(name))
    return df, effect_cols


def _newton_step(
    df: DataFrame, features: Sequence[str], binomial: bool, scratch: Scratch
) -> tuple[DataFrame, float, dict[str, float], float]:
    """Update the margins with one Newton step over the intercept and the given features.

    Returns the updated DataFrame, the intercept delta, the feature coefficients for this step and
    the expected loss reduction.
    """
    neg_grad, hess = _negative_gradient_and_hessian(binomial)
    terms = [lit(1.0), *map(col, features)]
    metrics = Observation()
    observed = df.observe(
        metrics,
        array(*(F.sum(neg_grad * term) for term in terms)).alias("gradient"),
        array(*(F.sum(hess * a * b) for a, b in product(terms, terms))).alias(
            "hessian"
        ),
    )
    staged = scratch.stage(observed)
    gradient = metrics.get["gradient"]
    hessian = np.reshape(metrics.get["hessian"], (len(terms), -1))
    solution = np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0]
    intercept_delta, *coef_values = solution.tolist()
    coefs = dict(zip(features, coef_values))
    updated = staged.withColumn(
        "_margin", col("_margin") + _weighted_sum(intercept_delta, coefs)
    )
    return updated, intercept_delta, coefs, float(solution @ gradient)


def _weighted_sum(intercept: float | None, weights: Mapping[str, float]) -> Column:
    terms = (col(name) * weight for name, weight in weights.items())
    return sum(terms, lit(intercept).cast("double"))
