"""Linear models of the interest rate.

Every function raises ``FitError`` if the features are collinear or there are too few cases.
"""

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.functions.exact import mean
from tractlens.functions.formatting import format_scientific
from tractlens.functions.significance import (
    REGRESSION_P_FLOOR,
    stars,
    two_sided_p,
    significance_label,
)
from tractlens.models.terms import (
    CREDIT_FEATURES,
    FEATURE_TITLES,
    FEATURES,
    INTERCEPT,
    MODEL_TERMS,
    TARGET,
    UNDERSERVED_TERM_INDEX,
    select_complete_cases,
    select_metro_cases,
    get_input_columns,
)
from tractlens.operators import least_squares
from tractlens.operators.filters import all_present
from tractlens.operators.least_squares import LinearFit, linear_predictor
from tractlens.operators.newton import RegularisedObjective, huber_loss, minimise
from tractlens.schemas import COUNTY_KEY, LOAN_KEY, TRACT_KEY
from tractlens.sources.workspace import cached, create_literal_table

MIN_CASES = 10

# Residual size, in percentage points, above which the robust fit treats a rate as an outlier.
HUBER_THRESHOLD = 0.5


def fit_rate_model(loans: DataFrame, features: Sequence[str] = FEATURES) -> LinearFit:
    """Fit an OLS regression of the rate on an intercept and the features, using complete cases."""
    return _fit_ols(select_complete_cases(loans, features), features)


def with_regression_sums(loans: DataFrame) -> tuple[DataFrame, Column]:
    """Return all loans with the model variables, and a product-sum aggregate over complete cases.

    This lets the regression run within another aggregation. Pass the sums to :func:`fit_from_sums`.
    """
    source_cols = dict(zip((TARGET, *FEATURES), get_input_columns()))
    variables = [
        least_squares.as_variable(
            loans, source_cols[name], f"model_{name}", 3 * (name == "income_k")
        )
        for name in (*FEATURES, TARGET)
    ]
    is_complete_case = all_present(*source_cols.values()).alias("is_case")
    df = loans.select("*", is_complete_case, *variables)
    model_cols = df.columns[-len(variables) :]
    return df, least_squares.product_sums(
        df, model_cols, "if(is_case, 1D, NULL)"
    ).alias("sums")


def fit_from_sums(groups: DataFrame) -> LinearFit:
    """Fit the :func:`fit_rate_model` regression from per-group :func:`with_regression_sums`."""
    variables = [*FEATURES, TARGET]
    sums = groups.agg(
        *(F.sum(F.col("sums")[i]) for i in range(comb(len(variables) + 2, 2)))
    )
    moments = least_squares.Moments.from_sums(variables, sums.first())
    return moments.fit(FEATURES, TARGET, _min_degrees_of_freedom(FEATURES))


def build_coefficient_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """Return each ``term`` with its ``coefficient`` and classical ``std_error``."""
    terms = [INTERCEPT, *(FEATURE_TITLES[name] for name in fit.features)]
    rows = zip(terms, fit.coefficients.tolist(), fit.std_errors.tolist())
    return create_literal_table(
        spark, rows, "term string, coefficient double, std_error double"
    )


def build_inference_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """Add ``t_stat``, two-sided ``p_value`` and ``stars`` to :func:`build_coefficient_table`."""
    return _with_t_tests(build_coefficient_table(spark, fit), fit.degrees_of_freedom)


def format_report(
    spark: SparkSession, fit: LinearFit, intercept: bool = False
) -> DataFrame:
    """Round and format the output of :func:`build_inference_table` for display."""
    terms = build_inference_table(spark, fit)
    return (terms if intercept else terms.filter(F.col("term") != INTERCEPT)).select(
        "term",
        F.round("coefficient", 5).alias("coefficient"),
        F.round("std_error", 5).alias("std_error"),
        F.round("t_stat", 3).alias("t_stat"),
        format_scientific(F.col("p_value")).alias("p_value"),
        significance_label(F.col("p_value")).alias("significant"),
    )


def summarise_fit(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """Return a single row of goodness-of-fit statistics.

    ``adj_r2_reference`` counts the intercept twice to stay comparable with earlier reports.
    """
    degrees = fit.degrees_of_freedom
    adjusted_r2_values = fit.adjusted_r2(degrees), fit.adjusted_r2(degrees - 1)
    return create_literal_table(
        spark,
        [(fit.n_cases, fit.residual_variance, fit.r2, *adjusted_r2_values)],
        "n_cases bigint, residual_variance double, r2 double,"
        " adj_r2 double, adj_r2_reference double",
    )


def compute_residuals(loans: DataFrame, fit: LinearFit) -> DataFrame:
    """Return the fitted rate and residual for each complete case."""
    return (
        select_complete_cases(loans, fit.features)
        .withColumn("fitted_rate", linear_predictor(fit.features, fit.coefficients))
        .selectExpr(
            *LOAN_KEY, "rate_orig", "fitted_rate", f"{TARGET} - fitted_rate AS residual"
        )
    )


def compute_geographic_gain(loans: DataFrame) -> DataFrame:
    """Compute the R-squared gain and F statistic from adding tract features to the credit model.

    Both models are fitted from a single pass over the same cases.
    """
    moments = least_squares.compute_moments(
        select_complete_cases(loans), [*FEATURES, TARGET]
    )
    full_fit = moments.fit(FEATURES, TARGET, _min_degrees_of_freedom(FEATURES))
    credit_fit = moments.fit(CREDIT_FEATURES, TARGET)
    r2_gain = f_stat = None
    if full_fit.r2 is not None:
        r2_gain = max(full_fit.r2 - credit_fit.r2, 0.0)
    if full_fit.residual_squares:
        n_added_features = len(FEATURES) - len(CREDIT_FEATURES)
        f_stat = (r2_gain / n_added_features) / (
            (1 - full_fit.r2) / full_fit.degrees_of_freedom
        )
    return create_literal_table(
        loans.sparkSession,
        [(full_fit.n_cases, credit_fit.r2, full_fit.r2, r2_gain, f_stat)],
        "n_cases bigint, r2_credit double, r2_full double, r2_gain double, f_stat double",
    )


def fit_with_tract_clustered_errors(loans: DataFrame) -> DataFrame:
    """Fit the regression on loans with a known tract, clustering standard errors by tract.

    Three features are constant within a tract, so the classical standard errors, returned alongside
    the clustered ones, overstate the precision of those coefficients.
    """
    cases = select_complete_cases(loans.filter(all_present(*TRACT_KEY)))
    fit = _fit_ols(cases, FEATURES)
    clustered_errors, n_tracts = least_squares.clustered_std_errors(
        cases, fit, TARGET, TRACT_KEY
    )
    terms = create_literal_table(
        loans.sparkSession,
        zip(MODEL_TERMS, fit.coefficients, fit.std_errors, clustered_errors),
        "term string, coefficient double, classical_std_error double, std_error double",
    )
    return _with_t_tests(terms, degrees=n_tracts - 1)


def fit_metro_effects(loans: DataFrame) -> DataFrame:
    """Estimate the underserved coefficient per metro area; null where it is not identifiable."""
    fits = least_squares.fit_by_group(
        select_metro_cases(loans),
        ["cbsa_metro_code"],
        FEATURES,
        TARGET,
        _min_degrees_of_freedom(FEATURES),
    )
    return fits.selectExpr(
        "cbsa_metro_code",
        "n_cases",
        f"coefficients[{UNDERSERVED_TERM_INDEX}] AS underserved_coef",
        f"std_errors[{UNDERSERVED_TERM_INDEX}] AS std_error",
        "r2",
    )


def fit_within_county_slopes(loans: DataFrame) -> DataFrame:
    """Estimate the slopes and their standard errors with county fixed effects."""
    cases = select_complete_cases(loans.filter(all_present(*COUNTY_KEY)))
    fit = least_squares.compute_within_group_moments(
        cases, [*FEATURES, TARGET], COUNTY_KEY
    ).fit(FEATURES, TARGET)
    return build_coefficient_table(loans.sparkSession, fit).filter(
        F.col("term") != INTERCEPT
    )


def fit_huber_coefficients(
    loans: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit coefficients that minimise the Huber loss, starting from the OLS solution."""
    objective = RegularisedObjective(huber_loss(threshold), FEATURES, TARGET)
    cases = select_complete_cases(loans).select(*FEATURES, TARGET)
    with cached(cases):
        coefficients = minimise(
            cases, objective, start=_fit_ols(cases, FEATURES).coefficients
        )
    rows = zip(MODEL_TERMS, coefficients.tolist())
    return create_literal_table(
        loans.sparkSession, rows, "term string, coefficient double"
    )


def find_most_overpriced_tracts(
    loans: DataFrame, top_n: int, min_cases: int
) -> DataFrame:
    """Return the tracts whose mean rate most exceeds the rate predicted by the credit features.

    The model is linear, so a tract's mean residual equals the residual at its exact column means.
    """
    fit = fit_rate_model(loans, CREDIT_FEATURES)
    input_cols = get_input_columns(CREDIT_FEATURES)
    tract_means = (
        loans.filter(all_present(*TRACT_KEY, *input_cols))
        .groupBy(*TRACT_KEY)
        .agg(
            F.count("*").alias("n_cases"),
            *(mean(loans, name).alias(name) for name in input_cols),
        )
        .filter(F.col("n_cases") >= min_cases)
    )
    excess_rate = F.col(TARGET) - linear_predictor(fit.features, fit.coefficients)
    sort_cols = [F.desc("excess_rate"), *TRACT_KEY]
    return (
        select_complete_cases(tract_means, CREDIT_FEATURES)
        .select(*TRACT_KEY, "n_cases", excess_rate.alias("excess_rate"))
        .orderBy(sort_cols)
        .limit(top_n)
        .withColumn("excess_rank", F.row_number().over(Window.orderBy(sort_cols)))
    )


def _with_t_tests(terms: DataFrame, degrees: int) -> DataFrame:
    return (
        terms.withColumn("t_stat", F.try_divide("coefficient", "std_error"))
        .withColumn(
            "p_value", two_sided_p(F.col("t_stat"), F.lit(degrees), REGRESSION_P_FLOOR)
        )
        .withColumn("stars", stars(F.col("p_value"), otherwise=""))
    )


def _fit_ols(cases: DataFrame, features: Sequence[str]) -> LinearFit:
    moments = least_squares.compute_moments(cases, [*features, TARGET])
    return moments.fit(features, TARGET, _min_degrees_of_freedom(features))


def _min_degrees_of_freedom(features: Sequence[str]) -> int:
    return MIN_CASES - len(features) - 1
