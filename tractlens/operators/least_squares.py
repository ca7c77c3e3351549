"""Ordinary least squares in a single pass over the data.

Spark sums the cross products of every pair of variables. These sufficient statistics determine the
coefficients, their standard errors and the fit of any subset of the features, and the same
aggregation works per group. Only a matrix with one row per feature is solved outside the JVM.

All variables must be non-null numeric columns.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tractlens import errors
from tractlens.errors import FitError

# Pickle these modules by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(errors)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tolerance bounds. A sum's relative error grows with its number of terms, up to the rows per task.
_NOISE_RANGE = (1e-13, 1e-9)

_DECIMAL_PLACES_KEY = "decimal_places"


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. The arrays hold the intercept first and then one entry per feature.

    ``unit_covariance`` is the covariance of the coefficients assuming unit error variance.
    """

    features: tuple[str, ...]
    coefficients: np.ndarray
    unit_covariance: np.ndarray
    n_cases: int
    degrees_of_freedom: int
    residual_squares: float
    total_squares: float

    @property
    def residual_variance(self) -> float:
        """The unbiased estimate of the error variance."""
        return self.residual_squares / self.degrees_of_freedom

    @property
    def std_errors(self) -> np.ndarray:
        """The classical standard errors, which assume independent observations."""
        return np.sqrt(self.residual_variance * np.diag(self.unit_covariance))

    @property
    def r2(self) -> float | None:
        """The proportion of variance explained, or None for a constant target."""
        return (
            1 - self.residual_squares / self.total_squares
            if self.total_squares
            else None
        )

    def adjusted_r2(self, degrees_of_freedom: int) -> float | None:
        """Return the adjusted R-squared for the given residual degrees of freedom."""
        if self.r2 is None or degrees_of_freedom < 1:
            return None
        return 1 - (1 - self.r2) * (self.n_cases - 1) / degrees_of_freedom


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares.

    ``scatter`` is the scatter matrix around the means of ``n_groups`` groups. ``squares`` holds
    each variable's uncentred sum of squares, which scales the tolerance for rounding error.
    """

    variables: tuple[str, ...]
    n_cases: int
    n_groups: int
    means: np.ndarray
    scatter: np.ndarray
    squares: np.ndarray

    @classmethod
    def from_sums(
        cls, variables: Sequence[str], sums: Sequence[float | None]
    ) -> "Moments":
        """Build the moments of a single group from its :func:`product_sums`."""
        gram_matrix = build_symmetric_matrix([value or 0.0 for value in sums])
        n_cases = round(gram_matrix[0, 0])
        totals = gram_matrix[0, 1:]
        cross_products = gram_matrix[1:, 1:]
        means = totals / max(n_cases, 1)
        scatter = cross_products - np.outer(totals, means)
        return cls(
            tuple(variables), n_cases, 1, means, scatter, np.diag(cross_products)
        )

    def fit(
        self, features: Sequence[str], target: str, min_degrees: int = 1
    ) -> LinearFit:
        """Regress ``target`` on the features, with one intercept per group."""
        dof = self.n_cases - self.n_groups - len(features)
        if dof < min_degrees:
            min_cases = self.n_cases - dof + min_degrees
            raise FitError(
                f"The regression needs {min_cases} cases or more but has {self.n_cases}."
            )

        x = [self.variables.index(name) for name in features]
        y = self.variables.index(target)
        tolerance = np.clip(self.n_cases * np.finfo(float).eps, *_NOISE_RANGE)
        inverse = _invert_scatter_matrix(
            self.scatter[np.ix_(x, x)], self.squares[x], tolerance, features
        )
        zero_threshold = tolerance * self.squares[y]
        total_squares = (
            self.scatter[y, y] if self.scatter[y, y] > zero_threshold else 0.0
        )
        slopes = inverse @ self.scatter[x, y] if total_squares else np.zeros(len(x))
        residual_squares = total_squares - slopes @ self.scatter[x, y]
        residual_squares = (
            residual_squares if residual_squares > zero_threshold else 0.0
        )

        # The intercept is the target mean minus the dot product of the slopes and feature means.
        jacobian = np.vstack([-self.means[x], np.eye(len(x))])
        covariance = jacobian @ inverse @ jacobian.T
        covariance[0, 0] += 1 / self.n_cases
        return LinearFit(
            features=tuple(features),
            coefficients=np.r_[self.means[y] - slopes @ self.means[x], slopes],
            unit_covariance=covariance,
            n_cases=self.n_cases,
            degrees_of_freedom=dof,
            residual_squares=float(residual_squares),
            total_squares=float(total_squares),
        )


def as_variable(df: DataFrame, column: str, alias: str, shift: int = 0) -> Column:
    """Cast a column to double, divide it by ``10**shift`` and name it ``alias``.

    For decimal columns, the scale is stored in the column metadata for :func:`product_sums`.
    """
    data_type = df.schema[column].dataType
    metadata = (
        {_DECIMAL_PLACES_KEY: data_type.scale + shift}
        if isinstance(data_type, DecimalType)
        else {}
    )
    return F.expr(f"double(`{column}`) / {10**shift}").alias(alias, metadata=metadata)


def product_sums(df: DataFrame, variables: Sequence[str], weight: str = "1D") -> Column:
    """Return an array of weighted sums of all pairwise products of the constant 1 and ``variables``.

    Variables with a known decimal scale are summed as integer values. Rounding errors would
    otherwise accumulate in one direction, because the same few values recur millions of times.
    """
    factors = [("1D", 0)]
    for name in variables:
        scale = df.schema[name].metadata.get(_DECIMAL_PLACES_KEY, 0)
        factors.append((f"rint(`{name}` * 1E{scale})" if scale else f"`{name}`", scale))
    sum_exprs = (
        f"sum({weight} * {a} * {b}) / 1E{a_scale + b_scale}"
        for (a, a_scale), (b, b_scale) in combinations_with_replacement(factors, 2)
    )
    return F.expr(f"array({', '.join(sum_exprs)})")


def build_symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its row-major upper triangle, including the diagonal."""
    size = int(np.sqrt(2 * len(upper_triangle)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def linear_predictor(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Return the intercept plus the sum of each feature times its coefficient."""
    intercept, *slopes = (f"{float(value)!r}D" for value in coefficients)
    terms = (
        f"{slope} * `{name}`" for name, slope in zip(features, slopes, strict=True)
    )
    return F.expr(" + ".join([intercept, *terms]))


def compute_moments(df: DataFrame, variables: Sequence[str]) -> Moments:
    """Compute the moments over all observations."""
    return Moments.from_sums(variables, df.agg(product_sums(df, variables)).first()[0])


def compute_within_group_moments(
    df: DataFrame, variables: Sequence[str], keys: Sequence[str]
) -> Moments:
    """Compute the moments around each group's means, for a model with group fixed effects.

    This needs neither dummy variables nor a join to the group means: each group's scatter matrix is
    derived from its product sums, and Spark sums the matrices.
    """
    pairs = list(combinations_with_replacement(range(len(variables) + 1), 2))
    overall_sql = ", ".join(f"sum(sums[{index}])" for index in range(len(pairs)))
    within_sql = ", ".join(
        f"coalesce(sum(sums[{index}] - sums[{a}] * sums[{b}] / sums[0]), 0D)"
        for index, (a, b) in enumerate(pairs)
        if a > 0
    )
    group_sums_df = df.groupBy(*keys).agg(product_sums(df, variables).alias("sums"))
    n_groups, sums, scatter = group_sums_df.selectExpr(
        "count(*)", f"array({overall_sql})", f"array({within_sql})"
    ).first()
    pooled = Moments.from_sums(variables, sums)
    return Moments(
        pooled.variables,
        pooled.n_cases,
        n_groups,
        pooled.means,
        build_symmetric_matrix(scatter),
        pooled.squares,
    )


def clustered_std_errors(
    df: DataFrame, fit: LinearFit, target: str, cluster_keys: Sequence[str]
) -> tuple[np.ndarray, int]:
    """Return the cluster-robust standard errors and the number of clusters.

    Uses the sandwich estimator of Liang and Zeger (1986) with the usual small-sample correction.
    """
    scores = {f"score_{i}": name for i, name in enumerate(("1", *fit.features))}
    residual = F.col(target) - linear_predictor(fit.features, fit.coefficients)
    scores_df = (
        df.withColumn("_residual", residual)
        .groupBy(*cluster_keys)
        .agg(
            *(
                F.expr(f"sum(_residual * {name}) AS {score}")
                for score, name in scores.items()
            )
        )
    )
    gram_matrix = build_symmetric_matrix(
        scores_df.agg(product_sums(scores_df, list(scores))).first()[0]
    )
    n_clusters = round(gram_matrix[0, 0])
    if n_clusters < 2:
        raise FitError("Clustered standard errors need at least two clusters.")
    correction = (
        n_clusters / (n_clusters - 1) * (fit.n_cases - 1) / fit.degrees_of_freedom
    )
    sandwich = fit.unit_covariance @ gram_matrix[1:, 1:] @ fit.unit_covariance
    return np.sqrt(correction * np.diag(sandwich).clip(min=0)), n_clusters


def fit_by_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    min_degrees: int = 1,
) -> DataFrame:
    """Fit a model per group, returning ``n_cases``, ``coefficients``, ``std_errors`` and ``r2``.

    Observations are aggregated map-side, so groups can be of any size. The last three columns are
    null for a group whose model cannot be fitted or whose target is constant.
    """
    variables = [*features, target]
    result_ddl = "n_cases bigint, coefficients array<double>, std_errors array<double>, r2 double"
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: dict) -> dict:
        moments = Moments.from_sums(variables, group["sums"])
        group["n_cases"] = moments.n_cases
        try:
            fit = moments.fit(features, target, min_degrees)
        except FitError:
            return group
        if fit.r2 is None:
            return group
        return dict(
            group, coefficients=fit.coefficients, std_errors=fit.std_errors, r2=fit.r2
        )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(fit_group, batch.to_pylist())), arrow_schema
            )

    group_sums_df = df.groupBy(*keys).agg(product_sums(df, variables).alias("sums"))
    return group_sums_df.mapInArrow(fit_batches, schema)


def _invert_scatter_matrix(
    scatter: np.ndarray, squares: np.ndarray, tolerance: float, features: Sequence[str]
) -> np.ndarray:
    # Scale by the feature norms so that rounding error has the same magnitude in every entry.
    norms = np.sqrt(np.where(squares > 0, squares, 1.0))
    scaling = np.outer(norms, norms)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / scaling)
    if eigenvalues[0] <= tolerance:
        collinear = [
            name
            for name, loading in zip(features, eigenvectors[:, 0])
            if abs(loading) > 1e-4
        ]
        raise FitError(
            f"These features are constant or linearly dependent: {', '.join(collinear)}."
        )
    return (eigenvectors / eigenvalues) @ eigenvectors.T / scaling
