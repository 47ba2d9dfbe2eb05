"""Decompose scores into a global mean, per-rater effects and per-subject effects.

The effects minimize the sum of squared errors plus an L2 term weighted by ``penalty``. Raters far
outnumber subjects, and each rater effect has a closed-form solution given the subject effects.
Eliminating the rater effects leaves one linear system over the subjects (the Schur complement).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize, stage
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.numbering import with_row_numbers

_MAX_ITERATIONS = 500
# The solver stops when the squared residual falls to this fraction of its initial value.
_RELATIVE_TOLERANCE = 1e-22


@dataclass(frozen=True)
class Effects:
    """The global mean and the keyed ``rater_effect`` and ``subject_effect`` DataFrames."""

    mean: float | None
    raters: DataFrame
    subjects: DataFrame


def fit_effects(
    df: DataFrame,
    rater_col: str,
    subject_cols: Sequence[str],
    score_col: str,
    penalty: float,
) -> Effects:
    """Fit the effects to null-free input. Subjects also include ``scores`` and ``total``."""
    pair_stats = df.groupBy(F.col(rater_col).alias("owner"), *subject_cols).agg(
        F.count("*").alias("scores"), F.sum(score_col).cast("double").alias("total")
    )
    pair_stats = stage(pair_stats)
    sums = [F.sum(name).alias(name) for name in ("scores", "total")]
    subjects = with_row_numbers(
        pair_stats.groupBy(*subject_cols).agg(*sums), "item", start=0
    )
    mean = subjects.agg(F.try_divide(F.sum("total"), F.sum("scores"))).first()[0]

    count = F.col("scores")
    centered_sum = F.col("total") - F.col("scores") * F.lit(mean)
    # After aggregation, each rater's window holds at most one row per subject.
    rater_window = Window.partitionBy("owner")
    weight = F.sum(count).over(rater_window) + penalty
    entries = (
        Lookup(subjects.select(*subject_cols, "item"), subject_cols)
        .attach(pair_stats, "owner")
        .select(
            "owner",
            "item",
            count,
            (count / F.sqrt(weight)).alias("value"),
            (
                centered_sum - count * F.sum(centered_sum).over(rater_window) / weight
            ).alias("target"),
        )
    )
    entries = stage(entries)
    system = entries.groupBy("item").agg(
        (F.sum(count) + float(penalty)).alias("diagonal"),
        F.sum("target").alias("target"),
    )
    solution = _solve_by_conjugate_gradients(system, entries)

    fitted = Lookup(
        subjects.join(solution, "item").select(*subject_cols, "subject_effect"),
        subject_cols,
    )
    residual_sum = F.sum(centered_sum - count * F.col("subject_effect"))
    raters = (
        fitted.attach(pair_stats, "owner")
        .groupBy(F.col("owner").alias(rater_col))
        .agg((residual_sum / (F.sum(count) + penalty)).alias("rater_effect"))
    )
    return Effects(
        mean, raters, subjects.drop("item").join(fitted.table, list(subject_cols))
    )


def _solve_by_conjugate_gradients(system: DataFrame, entries: DataFrame) -> DataFrame:
    """Solve (diagonal - Gram(entries)) * effect = target, with one pass per iteration."""
    effect, residual, direction, diagonal, value = map(
        F.col, ("subject_effect", "residual", "direction", "diagonal", "value")
    )

    def collect_sum(df: DataFrame, expr: Column) -> float:
        return df.agg(F.sum(expr)).first()[0] or 0.0

    initial_df = system.select("item", diagonal, F.col("target").alias("residual"))
    initial_guess = {"subject_effect": F.lit(0.0), "direction": residual / diagonal}
    state = materialize(initial_df.withColumns(initial_guess))
    sq_norm = initial_sq_norm = collect_sum(state, residual * residual / diagonal)
    for _ in range(_MAX_ITERATIONS):
        if sq_norm <= _RELATIVE_TOLERANCE * initial_sq_norm:
            return state.select("item", effect)
        joined = Lookup(state.select("item", direction), ["item"]).attach(
            entries, "owner"
        )
        gram_term = value * F.sum(value * direction).over(Window.partitionBy("owner"))
        gram_product = (
            joined.withColumn("pull", gram_term)
            .groupBy("item")
            .agg(F.sum("pull").alias("pull"))
        )
        state = materialize(state.join(gram_product, "item"))

        matvec = diagonal * direction - F.col("pull")
        step = sq_norm / collect_sum(state, direction * matvec)
        updates = {
            "subject_effect": effect + step * direction,
            "residual": residual - step * matvec,
        }
        state = state.withColumns(updates).drop("pull")
        prev_sq_norm = sq_norm
        sq_norm = collect_sum(state, residual * residual / diagonal)
        state = state.withColumn(
            "direction", residual / diagonal + sq_norm / prev_sq_norm * direction
        )
    raise RuntimeError(f"the effects did not converge in {_MAX_ITERATIONS} steps")
