"""Additive models over categorical features, fitted by backfitting.

Each feature's effects are stored in a DataFrame, so features can have any cardinality. Only
aggregates are collected to the driver, and rows are scored with joins.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    var_pop,
    zeroifnull,
)

from auditframe.functions.text import normalize_text
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.sources.scratch import pin, write_through

# The fit converges when a sweep changes the loss by at most this fraction of the initial loss.
_TOLERANCE = 1e-3
_MAX_SWEEPS = 100

# Bounds on the ridge penalty, the logistic step, and the log odds (to avoid probability 0 or 1).
_PENALTIES = (1e-3, 1e4)
_MAX_STEP = 3.0
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class CategoryModel:
    """An intercept plus one effect per feature and normalized category (zero if unseen)."""

    logistic: bool
    intercept: float
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction as ``output_col``."""
        keyed_df = df.withColumns(
            {
                _category_column_name(feature): normalize_text(feature)
                for feature in self.effects
            }
        )
        return self._with_effects(keyed_df).select(
            *df.columns, self._estimate().alias(output_col)
        )

    def _with_effects(self, keyed_df: DataFrame) -> DataFrame:
        for feature, effects in self.effects.items():
            keyed_df = lookup(
                keyed_df,
                effects,
                _category_column_name(feature),
                "left",
                null_is_key=True,
            )
        return keyed_df

    def _effect(self, feature: str) -> Column:
        return zeroifnull(f"_{feature}_effect") if feature in self.effects else lit(0.0)

    def _estimate(self) -> Column:
        linear_predictor = sum(map(self._effect, self.effects), lit(self.intercept))
        return (
            1 / (1 + exp(-_clip(linear_predictor, _MAX_LOG_ODDS)))
            if self.logistic
            else linear_predictor
        )


def backfit(
    df: DataFrame, features: Sequence[str], target: Column, logistic: bool = False
) -> CategoryModel:
    """Fit a linear or logistic regression of ``target`` on categorical ``features``.

    Rows are first aggregated to sufficient statistics per combination of categories. Each step
    then refits one feature to its partial residuals. Shrinkage is estimated from how much the
    effects vary beyond sampling noise, so an uninformative feature does not degrade the fit.
    """
    group_stats = pin(
        df.groupBy(
            *(
                normalize_text(feature).alias(_category_column_name(feature))
                for feature in features
            )
        ).agg(
            count("*").alias("n"),
            avg(target).alias("mean"),
            var_pop(target).alias("noise"),
        )
    )
    row_count, target_sum = (
        value or 0
        for value in group_stats.selectExpr("sum(n)", "sum(n * mean)").first()
    )
    # Two neutral pseudo-observations keep the intercept finite when the target is constant.
    intercept = (
        math.log((target_sum + 1) / (row_count - target_sum + 1))
        if logistic
        else target_sum / (row_count + 2)
    )
    model = CategoryModel(logistic, intercept, {})
    losses = []
    if not row_count:
        return model
    for feature in islice(cycle(features), _MAX_SWEEPS * len(features)):
        model, loss = _update_effects(model, group_stats, feature, row_count)
        losses.append(loss)
        sweep_losses = losses[-len(features) - 1 :]
        if (
            len(sweep_losses) > len(features)
            and max(sweep_losses) - min(sweep_losses) <= _TOLERANCE * losses[0]
        ):
            return model
    raise RuntimeError(f"the effects have not settled after {_MAX_SWEEPS} sweeps")


def _update_effects(
    model: CategoryModel, group_stats: DataFrame, feature: str, row_count: int
) -> tuple[CategoryModel, float]:
    """Take a Newton step per category; return the new model and the pre-update squared error."""
    n, estimate = col("n"), col("estimate")
    residual = col("mean") - estimate
    # Each step joins earlier results, so a checkpoint's size estimate would grow without bound.
    category_stats = write_through(
        model._with_effects(group_stats)
        .withColumn("estimate", model._estimate())
        .groupBy(_category_column_name(feature))
        .agg(
            F.sum(n * estimate * (1 - estimate) if model.logistic else n).alias(
                "weight"
            ),
            F.sum(n * residual).alias("residual"),
            F.sum(n * (residual**2 + col("noise"))).alias("loss"),
            F.max(model._effect(feature)).alias("before"),
        )
    )
    weight = col("weight")
    step = col("residual") / col("weight")
    raw_effect = col("before") + (_clip(step, _MAX_STEP) if model.logistic else step)
    sum_exprs = map(F.sum, ("loss", weight * step**2, weight * raw_effect**2, weight))
    category_count, loss, explained_sum_sq, effect_sum_sq, total_weight = (
        category_stats.agg(count("*"), *sum_exprs).first()
    )

    noise_var = (
        1.0
        if model.logistic
        else max(loss - explained_sum_sq, 0) / max(row_count - category_count, 1)
    )
    effect_var = (effect_sum_sq - category_count * noise_var) / total_weight
    penalty = min(
        max(noise_var / effect_var if effect_var > 0 else math.inf, _PENALTIES[0]),
        _PENALTIES[1],
    )
    regularized_effect = (raw_effect * weight / (weight + penalty)).alias(
        f"_{feature}_effect"
    )
    effects = broadcast_if_small(
        category_stats.select(_category_column_name(feature), regularized_effect),
        category_count,
    )
    return replace(model, effects={**model.effects, feature: effects}), loss


def _category_column_name(feature: str) -> str:
    return f"_{feature}_category"


def _clip(value: Column, bound: float) -> Column:
    return greatest(least(value, lit(bound)), lit(-bound))
