"""A log-linear model for imputing unknown outlet income.

All features come from the register: the outlet's own listed income, and the mean log listed income of its city,
district and kind (inferred from its name suffix). The model is fitted by ridge regression. A single aggregation
computes the normal equations for every fold, from which all cross-validation models and the final model are solved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    pmod,
    right,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from panelcast.functions.ordering import first_non_null
from panelcast.sources.outputs import create_small_table
from panelcast.workspace import Workspace

PEER_GROUPS = {"city": ["city"], "district": ["city", "district"], "kind": ["kind"]}
FEATURES = [
    "constant",
    "listed",
    "unlisted",
    *PEER_GROUPS,
    *[f"{name}_if_unlisted" for name in PEER_GROUPS],
]
FOLDS = 10
RIDGE = 0.1
KIND_LENGTH = 3
# Smoothing pseudo-count: each group mean is shrunk toward the global mean as if it had this many extra average outlets.
PRIOR_OUTLETS = 5
# Keeps every prediction within the range of a double.
MAX_LOG_INCOME = 700.0


def build_outlet_features(
    covariates: DataFrame, register: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return one row per outlet in ``covariates``, with ``known_income``, ``listed_income`` and ``features``."""
    register_with_kind = register.filter(isnotnull("pchc")).withColumn(
        "kind", right("outlet_name", lit(KIND_LENGTH))
    )
    first_values = [
        first_non_null(name, col("row_no")) for name in ("district", "kind")
    ]
    listed_outlets = register_with_kind.groupBy("pchc").agg(
        _positive_mean("drug_income_k").alias("listed_income"), *first_values
    )
    outlets = covariates.filter(isnotnull("pchc")).groupBy("pchc")
    outlets = outlets.agg(
        _positive_mean("est_income").alias("known_income"), F.min("city").alias("city")
    )
    outlets = outlets.join(listed_outlets, "pchc", "left")

    peer_keys = {
        name: array(lit(name), *columns) for name, columns in PEER_GROUPS.items()
    }
    log_income = log("drug_income_k")
    peers = register_with_kind.withColumn(
        "peers", explode(array(*peer_keys.values()))
    ).groupBy("peers")
    peers = workspace.save(
        peers.agg(F.sum(log_income).alias("logs"), count(log_income).alias("known")),
        "peers",
    )
    global_mean = peers.agg(try_divide(F.sum("logs"), F.sum("known"))).first()[0] or 0.0
    smoothed_effect = (col("logs") - global_mean * col("known")) / (
        col("known") + PRIOR_OUTLETS
    )
    for name, key in peer_keys.items():
        peer_effects = peers.select("peers", smoothed_effect.alias(f"{name}_excess"))
        outlets = outlets.withColumn("peers", key).join(peer_effects, "peers", "left")

    effects = [coalesce(f"{name}_excess", lit(0.0)) for name in peer_keys]
    is_unlisted = isnull("listed_income").cast("double")
    centered_log_income = coalesce(log("listed_income") - global_mean, lit(0.0))
    features = array(
        lit(1.0),
        centered_log_income,
        is_unlisted,
        *effects,
        *[effect * is_unlisted for effect in effects],
    )
    return outlets.select(
        "pchc", "known_income", "listed_income", features.alias("features")
    )


@dataclass(frozen=True)
class IncomeModel:
    """Ridge coefficients: ``weights`` are fitted on all outlets, and ``held_out[f]`` on those outside fold ``f``."""

    weights: list[float]
    held_out: list[list[float]]

    @classmethod
    def fit(cls, outlets: DataFrame) -> IncomeModel:
        num_features = len(FEATURES)
        labeled_outlets = outlets.filter(isnotnull("known_income"))
        training_rows = labeled_outlets.withColumn(
            "x", array_append("features", log("known_income"))
        )
        products = ", ".join(
            f"sum(x[{min(i, j)}] * x[{max(i, j)}])"
            for i in range(num_features)
            for j in range(num_features + 1)
        )
        equations = np.zeros((FOLDS, num_features, num_features + 1))
        for fold, sums in (
            training_rows.groupBy(_outlet_fold())
            .agg(expr(f"array({products})"))
            .collect()
        ):
            equations[fold] = np.reshape(sums, (num_features, num_features + 1))
        return cls(
            _solve_ridge(equations),
            [_solve_ridge(np.delete(equations, fold, axis=0)) for fold in range(FOLDS)],
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> IncomeModel:
        row = table.first()
        return cls(row.weights, row.held_out)

    def to_table(self, spark: SparkSession) -> DataFrame:
        schema = "features array<string>, weights array<double>, held_out array<array<double>>"
        return create_small_table(
            spark, [(FEATURES, self.weights, self.held_out)], schema
        )

    def predict(self, outlets: DataFrame) -> DataFrame:
        """Add ``predicted_income`` to the features of new outlets."""
        return outlets.withColumn(
            "predicted_income", _predict_income(lit(self.weights))
        )

    def predict_held_out(self, outlets: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but out-of-fold: score each outlet with the model fitted without its fold."""
        return outlets.withColumn(
            "predicted_income", _predict_income(lit(self.held_out)[_outlet_fold()])
        )


def compute_income_errors(predictions: DataFrame) -> DataFrame:
    """Compute the root mean square log error of the model and of a baseline that scales listed income by a constant."""
    log_actual = log("known_income")
    is_unlisted = isnull("listed_income")
    log_ratio = log_actual - log("listed_income")
    unlisted_log_actual = when(is_unlisted, log_actual)
    listed_sse = var_pop(log_ratio) * count(log_ratio)
    unlisted_sse = (
        var_pop(unlisted_log_actual) + (avg(unlisted_log_actual) - avg(log_actual)) ** 2
    ) * count(unlisted_log_actual)
    baseline_sse = coalesce(listed_sse, lit(0.0)) + coalesce(unlisted_sse, lit(0.0))
    return predictions.agg(
        count(log_actual).alias("outlets"),
        sqrt(avg((log("predicted_income") - log_actual) ** 2)).alias("model_error"),
        sqrt(try_divide(baseline_sse, count(log_actual))).alias("baseline_error"),
    )


def _positive_mean(column: str) -> Column:
    return avg(when(col(column) > 0, col(column)))


def _outlet_fold() -> Column:
    return pmod(F.hash("pchc"), lit(FOLDS))


def _solve_ridge(fold_equations: np.ndarray) -> list[float]:
    equations = fold_equations.sum(axis=0)
    penalty = RIDGE * np.diag([name != "constant" for name in FEATURES])
    return np.linalg.lstsq(equations[:, :-1] + penalty, equations[:, -1])[0].tolist()


def _predict_income(weights: Column) -> Column:
    log_income = sum(col("features")[i] * weights[i] for i in range(len(FEATURES)))
    return exp(greatest(least(log_income, lit(MAX_LOG_INCOME)), lit(-MAX_LOG_INCOME)))
