"""Logistic regression that predicts whether a loan's rate is above the median.

It minimises the total log loss plus an L2 penalty (half the sum of squared coefficients). Features
are not scaled and the intercept is not penalised, so coefficients are in each feature's own units.
"""

from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.errors import SingleClassError
from tractlens.models.terms import (
    FEATURE_TITLES,
    FEATURES,
    INTERCEPT,
    TARGET,
    UNDERSERVED_TERM_INDEX,
    rank_by_magnitude,
)
from tractlens.operators import newton
from tractlens.operators.distributions import exact_quantiles
from tractlens.operators.joins import join_null_safe
from tractlens.operators.least_squares import linear_predictor
from tractlens.operators.resampling import split_duplicate_counts, is_test_row
from tractlens.schemas import LOAN_KEY
from tractlens.sources.workspace import cached, create_literal_table, materialize

LABEL = "high_rate"
TEST_SHARE = 0.2

TERM_SCHEMA = "term string, coefficient double, importance_rank int"
ACCURACY_SCHEMA = (
    "n_cases bigint, median_rate double, n_train bigint, n_test bigint, accuracy double,"
    " no_model_reason string"
)

_OBJECTIVE = newton.RegularisedObjective(newton.log_loss, FEATURES, LABEL, penalty=1.0)


@dataclass(frozen=True)
class HighRateModel:
    """A fitted model with everything needed for scoring. The intercept is the first coefficient."""

    features: list[str]
    coefficients: list[float]
    median_rate: float

    @classmethod
    def from_table(cls, table: DataFrame) -> "HighRateModel":
        """Load a model serialised by :meth:`to_table`."""
        return cls(**table.first().asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row table that can be published like any other."""
        schema = (
            "features array<string>, coefficients array<double>, median_rate double"
        )
        return create_literal_table(spark, [astuple(self)], schema)

    def ranked_terms(self, spark: SparkSession) -> DataFrame:
        """Return each term's signed coefficient and, for features, its rank by magnitude."""
        terms = [INTERCEPT, *(FEATURE_TITLES[name] for name in self.features)]
        rows = zip(
            terms, self.coefficients, [None, *rank_by_magnitude(self.coefficients[1:])]
        )
        return create_literal_table(spark, rows, TERM_SCHEMA)

    def score(self, cases: DataFrame) -> DataFrame:
        """Add the true label, the ``probability`` of a high rate and the ``predicted`` label."""
        log_odds = linear_predictor(self.features, self.coefficients)
        return (
            with_label(cases, self.median_rate)
            .withColumn("probability", 1 / (1 + F.exp(-log_odds)))
            .withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
        )


def median_rate(cases: DataFrame) -> float | None:
    """Return the exact, interpolated median rate, or None for empty input."""
    return (
        exact_quantiles(cases, [], "rate_orig", {"median": 0.5})
        .select("median")
        .first()[0]
    )


def with_label(cases: DataFrame, median: float | Column | None) -> DataFrame:
    """Add the label: 1 for a rate strictly above the median, otherwise 0."""
    return cases.withColumn(LABEL, (F.col(TARGET) > median).cast("int"))


def train(
    cases: DataFrame, median: float | None, weight_col: str | None = None
) -> HighRateModel:
    """Fit the model, optionally using ``weight_col`` as frequency weights.

    Raises ``SingleClassError`` unless both classes are present.
    """
    labelled = with_label(cases, median).select(
        *FEATURES, LABEL, *filter(None, [weight_col])
    )
    with cached(labelled):
        weight = F.col(weight_col) if weight_col else F.lit(1)
        counts = F.sum(weight * F.col(LABEL)), F.sum(weight), F.count("*")
        positive_weight, total_weight, n_rows = labelled.agg(*counts).first()
        if not positive_weight or positive_weight == total_weight:
            raise SingleClassError(
                "The classifier needs both labels: high rates, and others."
            )
        objective = replace(_OBJECTIVE, weight=weight_col)
        initial_coefficients = newton.fit_initial_coefficients(
            labelled, objective, n_rows
        )
        coefficients = newton.minimise(labelled, objective, initial_coefficients)
    return HighRateModel(list(FEATURES), coefficients.tolist(), median)


def split_by_loan(cases: DataFrame, seed: int) -> DataFrame:
    """Add ``split_name``: ``test`` for 20% of the loans, ``train`` for the rest.

    All rows of a loan are assigned to the same split, so duplicates cannot leak into the test set.
    """
    is_test = is_test_row(LOAN_KEY, TEST_SHARE, seed)
    return cases.withColumn("split_name", F.when(is_test, "test").otherwise("train"))


def train_and_evaluate(
    cases: DataFrame, seed: int
) -> tuple[HighRateModel | None, DataFrame]:
    """Train on 80% of the rows, and return the model and its accuracy on the held-out rows.

    Each row is held out with equal probability regardless of its loan, so duplicate rows can
    appear in both splits. The median is computed over all cases before splitting.

    If the training set has only one class, the model is None, the accuracy is null, and
    ``no_model_reason`` explains why. Raises ``FitError`` if the fit does not converge.
    """
    median = median_rate(cases)
    split = split_duplicate_counts(cases.select(TARGET, *FEATURES), TEST_SHARE, seed)
    with cached(split):
        try:
            model, reason = train(split.filter("n_train > 0"), median, "n_train"), None
            scored, n_correct_sql = (
                model.score(split),
                f"sum(if(predicted = {LABEL}, n_test, 0))",
            )
        except SingleClassError as error:
            model, reason, scored, n_correct_sql = None, str(error), split, "NULL"
        n_train, n_test, accuracy = scored.selectExpr(
            "coalesce(sum(n_train), 0)",
            "coalesce(sum(n_test), 0)",
            f"try_divide({n_correct_sql}, sum(n_test))",
        ).first()
    metrics = (n_train + n_test, median, n_train, n_test, accuracy, reason)
    return model, create_literal_table(cases.sparkSession, [metrics], ACCURACY_SCHEMA)


def fit_metro_odds_ratios(
    cases: DataFrame, small_group_cases: int = newton.SMALL_GROUP_CASES
) -> DataFrame:
    """Fit one model per metro area, using the area's median rate as the label threshold.

    Returns the odds ratio of the underserved flag and the mean log loss. Both are null for areas
    with only one class.
    """
    key = "cbsa_metro_code"
    metros = materialize(
        exact_quantiles(cases, [key], "rate_orig", {"median_rate": 0.5}).selectExpr(
            key,
            "n_values AS n_cases",
            "median_rate",
            "max_value > median_rate AS has_both_labels",
        )
    )
    trainable = join_null_safe(cases, metros.filter("has_both_labels"), [key], "inner")
    labelled = with_label(trainable, F.col("median_rate"))
    fits = newton.minimise_by_group(
        labelled, key, "n_cases", _OBJECTIVE, small_group_cases
    )
    return metros.join(fits, key, "left").selectExpr(
        key,
        "n_cases",
        "median_rate",
        f"exp(coefficients[{UNDERSERVED_TERM_INDEX}]) AS underserved_odds_ratio",
        "loss / n_cases AS log_loss",
    )
