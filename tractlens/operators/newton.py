"""Fit linear models with a convex loss using Newton's method.

Each iteration computes the loss, gradient and Hessian in one Spark aggregation. With few features,
this converges in about six passes over the data, compared with dozens for gradient descent, and
many groups can share a pass. Warm-starting from a fit on a bounded sample reduces this to about
three passes. The final solution is always the optimum for the full dataset.

All variables must be non-null numeric columns. The first coefficient is the intercept.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractlens.errors import FitError
from tractlens.operators.joins import join_null_safe
from tractlens.operators.least_squares import product_sums, build_symmetric_matrix
from tractlens.operators.reshape import union_by_name
from tractlens.sources.workspace import cached, create_literal_table, materialize

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 1000

# Row limit (a few megabytes) for in-memory fits of small groups and warm-start samples.
SMALL_GROUP_CASES = 50_000

# Tolerances relative to the objective, for convergence and for floating-point error.
_CONVERGED = 1e-13
_NOISE = 1e-10

# Maps a prediction and a target to the loss and its first two derivatives with respect to the
# prediction. The third argument is ``pyspark.sql.functions`` for columns and ``numpy`` for arrays.
LossFunction = Callable[..., tuple]


def log_loss(margin, label, math) -> tuple:
    """Return the logistic loss and its derivatives for a 0/1 label and a log-odds prediction."""
    # Use the log odds against the true label to avoid catastrophic cancellation for tiny losses.
    sign, abs_margin = 1 - 2 * label, math.abs(margin)
    loss = (sign * margin + abs_margin) / 2 + math.log1p(math.exp(-abs_margin))
    error_prob = math.exp(sign * margin - loss)
    return loss, sign * error_prob, error_prob * (1 - error_prob)


def huber_loss(threshold: float) -> LossFunction:
    """Build a Huber loss function: quadratic for residuals up to ``threshold``, linear beyond."""

    def loss(prediction, target, math) -> tuple:
        residual = prediction - target
        clipped = (math.abs(residual + threshold) - math.abs(residual - threshold)) / 2
        is_inlier = (1 + math.sign(threshold - math.abs(residual))) / 2
        # Add a small epsilon to the curvature so the Hessian stays invertible with few inliers.
        return clipped * (residual - clipped / 2), clipped, is_inlier + 1e-7

    return loss


@dataclass(frozen=True)
class NewtonState:
    """Solver state for a single optimisation.

    ``coefficients`` is the next point to evaluate, or the optimum once ``done``. It equals the best
    point so far plus ``step``. ``best`` is the objective value at that best point, and ``slope`` is
    the directional derivative there along ``step``.
    """

    coefficients: Sequence[float]
    step: Sequence[float] | None = None
    best: float | None = None
    slope: float | None = None
    done: bool = False


_SEARCH_COLUMNS = "coefficients array<double>, step array<double>, best double, slope double, done boolean"


@dataclass(frozen=True)
class RegularisedObjective:
    """Total loss plus an L2 term: ``penalty`` times half the sum of squared feature coefficients.

    ``weight`` optionally names a column of frequency weights.
    """

    loss: LossFunction
    features: Sequence[str]
    target: str
    penalty: float = 0.0
    weight: str | None = None

    def aggregate(self, df: DataFrame, *keys: str) -> DataFrame:
        """Aggregate ``loss``, ``gradient`` and ``hessian`` per group at the rows' ``coefficients``.

        Passing the coefficients as a column rather than as literals keeps the generated code
        identical across iterations, so it is compiled only once.
        """
        terms = (
            f"coefficients[{i}] * `{name}`" for i, name in enumerate(self.features, 1)
        )
        derivatives = self.loss(F.col("_prediction"), F.col(self.target), F)
        if self.weight:
            derivatives = [
                F.col(self.weight) * derivative for derivative in derivatives
            ]
        gradient_sql = ", ".join(f"sum(_slope * `{name}`)" for name in self.features)
        return (
            df.withColumn(
                "_prediction", F.expr(" + ".join(["coefficients[0]", *terms]))
            )
            .withColumns(dict(zip(("_loss", "_slope", "_curvature"), derivatives)))
            .groupBy(*keys)
            .agg(
                F.sum("_loss").alias("loss"),
                F.expr(f"array(sum(_slope), {gradient_sql})").alias("gradient"),
                product_sums(df, self.features, weight="_curvature").alias("hessian"),
            )
        )

    def evaluate(
        self,
        design: np.ndarray,
        target: np.ndarray,
        coefs: Sequence[float],
        weights: np.ndarray | int = 1,
    ) -> tuple:
        """Compute :meth:`aggregate` in NumPy for a design matrix whose first column is all ones."""
        loss, slope, curvature = (
            weights * term for term in self.loss(design @ coefs, target, np)
        )
        hessian = (design.T * curvature) @ design
        return loss.sum(), slope @ design, hessian[np.triu_indices_from(hessian)]

    def advance(
        self,
        state: NewtonState,
        loss: float,
        gradient: Sequence[float],
        hessian: Sequence[float],
    ) -> NewtonState:
        """Return the next solver state, given the current loss, gradient and Hessian."""
        coefs = np.asarray(state.coefficients)
        ridge = np.r_[0.0, np.full(len(self.features), self.penalty)]
        value = loss + ridge @ coefs**2 / 2
        gradient = gradient + ridge * coefs

        if state.best is not None and value > state.best * (1 + _NOISE):
            # The step overshot. Backtrack to the intersection of the tangents at its endpoints.
            step = np.asarray(state.step)
            end_slope = gradient @ step
            intersection = (value - state.best - end_slope) / (state.slope - end_slope)
            damping = float(np.clip(intersection, 1e-9, 0.5))
            new_step = step * damping
            return NewtonState(
                coefs - step + new_step, new_step, state.best, state.slope * damping
            )

        curvature = build_symmetric_matrix(hessian) + np.diag(ridge)
        scale = np.sqrt(np.diag(curvature))
        step = (
            -np.linalg.solve(curvature / np.outer(scale, scale), gradient / scale)
            / scale
        )
        slope = float(gradient @ step)
        converged = bool(-slope <= max(_CONVERGED * value, np.finfo(float).eps))
        return NewtonState(coefs + step, step, float(value), slope, converged)

    def solve(
        self, evaluate_at: Callable[[Sequence[float]], tuple], start=None
    ) -> NewtonState:
        """Iterate to convergence, calling ``evaluate_at`` for the loss, gradient and Hessian."""
        state = NewtonState(
            np.zeros(len(self.features) + 1) if start is None else start
        )
        for _ in range(MAX_ITERATIONS):
            state = self.advance(state, *evaluate_at(state.coefficients))
            if state.done:
                return state
        raise FitError(f"The fit did not converge in {MAX_ITERATIONS} iterations.")

    def solve_in_memory(self, table: pa.Table) -> NewtonState:
        """Fit a small Arrow table in memory and return the converged state."""
        features = (table[name].to_numpy() for name in self.features)
        design = np.column_stack([np.ones(table.num_rows), *features])
        target = table[self.target].to_numpy()
        weights = table[self.weight].to_numpy() if self.weight else 1
        return self.solve(lambda coefs: self.evaluate(design, target, coefs, weights))

    def pilot(self, sample: pa.Table) -> NewtonState:
        """Return an initial state at the sample's optimum, or at zero if its target is constant."""
        if len(sample[self.target].unique()) < 2:
            return NewtonState(np.zeros(len(self.features) + 1))
        return NewtonState(self.solve_in_memory(sample).coefficients)


def fit_initial_coefficients(
    df: DataFrame,
    objective: RegularisedObjective,
    n_rows: int,
    sample_rows: int = SMALL_GROUP_CASES,
) -> Sequence[float]:
    """Fit a warm start for :func:`minimise` on about ``sample_rows`` of the ``n_rows`` rows."""
    sample = df.sample(sample_rows / max(n_rows, sample_rows, 1), seed=0)
    return objective.pilot(sample.toArrow()).coefficients


def minimise(
    df: DataFrame, objective: RegularisedObjective, start: Sequence[float] | None = None
) -> np.ndarray:
    """Return the optimal coefficients. Cache ``df`` first, since every iteration scans it."""

    def evaluate_at(coefs: Sequence[float]) -> tuple:
        coefs_df = create_literal_table(
            df.sparkSession, [(list(coefs),)], "point array<double>"
        )
        return objective.aggregate(
            df.withColumn("coefficients", coefs_df.scalar())
        ).first()

    return np.asarray(objective.solve(evaluate_at, start).coefficients)


def minimise_by_group(
    df: DataFrame,
    key: str,
    group_size_col: str,
    objective: RegularisedObjective,
    small_group_rows: int = SMALL_GROUP_CASES,
) -> DataFrame:
    """Return the optimal ``coefficients`` and total unpenalised ``loss`` for each non-null key.

    ``group_size_col`` holds the row count of each row's group. Small groups, which can need many
    iterations, are each fitted within a single task. Large groups stay distributed and are fitted
    together in one pass per iteration, each warm-started from a sample of about
    ``small_group_rows`` rows. Weights are not supported.
    """
    is_small = F.col(group_size_col) <= small_group_rows
    columns = (key, *objective.features, objective.target)
    schema = StructType([df.schema[key], *StructType.fromDDL(_SEARCH_COLUMNS)])
    in_pilot = (F.rand(seed=0) * F.col(group_size_col) < small_group_rows).alias(
        "_in_pilot"
    )
    small_groups_df = df.where(is_small).select(*columns)
    large_groups_df = df.where(~is_small).select(*columns, in_pilot)
    states_df = union_by_name(
        [
            _minimise_small_groups(small_groups_df, objective.solve_in_memory, schema),
            *_minimise_large_groups(large_groups_df, objective, schema),
        ]
    )
    l2_sql = " + ".join(
        f"pow(coefficients[{i + 1}], 2)" for i in range(len(objective.features))
    )
    loss_sql = f"best + slope / 2 - {objective.penalty / 2}D * ({l2_sql})"
    return states_df.selectExpr(key, "coefficients", f"{loss_sql} AS loss")


def _minimise_small_groups(
    df: DataFrame, solver: Callable[[pa.Table], NewtonState], schema: StructType
) -> DataFrame:
    key = schema.names[0]
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        state = solver(group)
        return pa.Table.from_pylist(
            [{key: group[key][0].as_py(), **asdict(state)}], arrow_schema
        )

    return df.groupBy(key).applyInArrow(fit_group, schema)


def _minimise_large_groups(
    df: DataFrame, objective: RegularisedObjective, schema: StructType
) -> list[DataFrame]:
    """Return the states that converged in each iteration, materialized with one row per group."""
    key = schema.names[0]
    arrow_schema = to_arrow_schema(schema)
    state_fields = [field.name for field in fields(NewtonState)]

    def advance(group: dict) -> dict:
        state = NewtonState(*(group[name] for name in state_fields))
        state = objective.advance(
            state, group["loss"], group["gradient"], group["hessian"]
        )
        return {key: group[key], **asdict(state)}

    def advance_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(advance, batch.to_pylist())), arrow_schema
            )

    zeros = F.array_repeat(F.lit(0.0), len(objective.features) + 1)

    converged_dfs = []
    with cached(df):
        initial_df = _minimise_small_groups(
            df.where("_in_pilot"), objective.pilot, schema
        )
        groups_df = df.select(key).distinct().join(initial_df, key, "left")
        active_df = materialize(
            groups_df.withColumn("coefficients", F.nvl("coefficients", zeros))
        )
        while not active_df.isEmpty():
            if len(converged_dfs) == MAX_ITERATIONS:
                raise FitError(
                    f"Some groups did not converge in {MAX_ITERATIONS} iterations."
                )
            joined_df = join_null_safe(
                df, active_df.select(key, "coefficients"), [key], "inner"
            )
            aggregated_df = objective.aggregate(joined_df, key).join(active_df, key)
            states_df = materialize(aggregated_df.mapInArrow(advance_batches, schema))
            converged_dfs.append(states_df.where("done"))
            active_df = states_df.where("NOT done")
    return converged_dfs
