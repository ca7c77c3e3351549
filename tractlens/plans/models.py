"""Jobs that fit the rate regression and the above-median-rate classifier."""

from pyspark.sql import DataFrame, SparkSession

from tractlens.domain import DEFAULT_SEED
from tractlens.errors import SingleClassError
from tractlens.models import high_rate, rate_regression
from tractlens.models.high_rate import LABEL, HighRateModel
from tractlens.models.terms import (
    FEATURES,
    TARGET,
    select_complete_cases,
    select_metro_cases,
)
from tractlens.schemas import LOAN_KEY
from tractlens.sources.releases import current_release, publishing
from tractlens.sources.tables import DataDir, Tables


def design_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the design matrix of complete cases with their features, rate and label."""
    feature_cols = [name for name in FEATURES if name not in LOAN_KEY]
    labelled_cases = _load_labelled_cases(spark, data_dir)
    return labelled_cases.selectExpr(
        *LOAN_KEY, *feature_cols, f"{TARGET} AS rate_orig", LABEL
    )


def above_median_label(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Label each complete case by whether its rate is strictly above the complete-case median."""
    return _load_labelled_cases(spark, data_dir).select(*LOAN_KEY, "rate_orig", LABEL)


def ols_coefficients(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the OLS coefficients of the interest rate regression."""
    fit = rate_regression.fit_rate_model(_load_loans(spark, data_dir))
    return rate_regression.build_coefficient_table(spark, fit).select(
        "term", "coefficient"
    )


def ols_inference(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test the underserved-tract effect on rates, controlling for the other features."""
    return rate_regression.build_inference_table(
        spark, rate_regression.fit_rate_model(_load_loans(spark, data_dir))
    )


def clustered_rate_inference(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test the regression coefficients using standard errors clustered by tract."""
    return rate_regression.fit_with_tract_clustered_errors(_load_loans(spark, data_dir))


def ols_residuals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the fitted rate and residual for each loan."""
    loans = _load_loans(spark, data_dir)
    return rate_regression.compute_residuals(
        loans, rate_regression.fit_rate_model(loans)
    )


def ols_fit_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute goodness-of-fit statistics for the rate regression."""
    fit = rate_regression.fit_rate_model(_load_loans(spark, data_dir))
    return rate_regression.summarise_fit(spark, fit)


def geographic_variance_explained(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the R-squared gain from adding tract features to the credit-only rate model."""
    return rate_regression.compute_geographic_gain(_load_loans(spark, data_dir))


def ols_by_metro(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit the regression per metro area to compare the underserved effect."""
    return rate_regression.fit_metro_effects(_load_loans(spark, data_dir))


def within_county_rate_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit the regression with county fixed effects to control for local market differences."""
    return rate_regression.fit_within_county_slopes(_load_loans(spark, data_dir))


def robust_rate_regression(
    spark: SparkSession,
    data_dir: DataDir,
    threshold: float = rate_regression.HUBER_THRESHOLD,
) -> DataFrame:
    """Fit a Huber regression to check whether the underserved effect is robust to rate outliers."""
    return rate_regression.fit_huber_coefficients(
        _load_loans(spark, data_dir), threshold
    )


def overpriced_tracts(
    spark: SparkSession, data_dir: DataDir, top: int = 100, min_cases: int = 20
) -> DataFrame:
    """Return the tracts with the highest mean residual under the credit-only rate model."""
    return rate_regression.find_most_overpriced_tracts(
        _load_loans(spark, data_dir), top, min_cases
    )


def train_test_split(
    spark: SparkSession, data_dir: DataDir, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the complete cases deterministically into training (80%) and test (20%) sets."""
    split_cases = high_rate.split_by_loan(
        select_complete_cases(_load_loans(spark, data_dir)), seed
    )
    return split_cases.select(*LOAN_KEY, "rate_orig", "split_name")


def logistic_fit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit the classifier on all complete cases and return its coefficients ranked by magnitude."""
    cases = select_complete_cases(_load_loans(spark, data_dir))
    return high_rate.train(cases, high_rate.median_rate(cases)).ranked_terms(spark)


def feature_importance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the classifier's features in descending order of absolute coefficient."""
    features = logistic_fit(spark, data_dir).filter("importance_rank IS NOT NULL")
    return features.orderBy("importance_rank")


def logistic_accuracy(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate the classifier on an 80/20 split; publish coefficients and accuracy."""
    model, accuracy = high_rate.train_and_evaluate(
        select_complete_cases(_load_loans(spark, data_dir)), seed
    )
    if model is None:
        raise SingleClassError(accuracy.first().no_model_reason)
    with publishing(spark, output_dir) as release:
        release.write_all(
            {
                "classifier_terms": model.ranked_terms(spark),
                "classifier_accuracy": accuracy,
            }
        )
    return release.read("classifier_accuracy").drop("no_model_reason")


def high_rate_scores(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every complete case with a saved classifier.

    The model is loaded from ``model_dir``. If ``model_dir`` is omitted, a model is first trained
    on these cases and published to ``output_dir``.
    """
    cases = select_complete_cases(_load_loans(spark, data_dir))
    if model_dir is None:
        trained_model = high_rate.train(cases, high_rate.median_rate(cases))
        with publishing(spark, output_dir) as release:
            release.write("high_rate_model", trained_model.to_table(spark))
        model_dir = release.location
    model = HighRateModel.from_table(
        current_release(spark, model_dir).read("high_rate_model")
    )
    return model.score(cases).select(*LOAN_KEY, LABEL, "probability", "predicted")


def logistic_by_metro(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit the classifier per metro area to compare underserved-tract odds ratios."""
    return high_rate.fit_metro_odds_ratios(
        select_metro_cases(_load_loans(spark, data_dir))
    )


def _load_loans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return Tables(spark, data_dir)["loan_records"]


def _load_labelled_cases(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    cases = select_complete_cases(_load_loans(spark, data_dir))
    return high_rate.with_label(cases, high_rate.median_rate(cases))
