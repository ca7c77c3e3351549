"""Jobs for the twelve business questions in ``analysis.questions``, plus a combined report."""

from pyspark.sql import DataFrame, SparkSession

from tractlens.analysis.questions import BusinessQuestions
from tractlens.operators.profiling import count_rows
from tractlens.sources.releases import publishing
from tractlens.sources.tables import DataDir, Tables
from tractlens.sources.workspace import cached


def business_questions_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish all twelve result tables in one release and return their row counts."""
    questions = BusinessQuestions(Tables(spark, data_dir))
    answers = questions.answers()
    with (
        cached(questions.tract_totals, questions.delinquency_totals),
        publishing(spark, output_dir) as release,
    ):
        release.write_all(answers)
    return count_rows({name: release.read(name) for name in answers}, "question")


def county_loan_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the loan count and average interest rate, LTV and income by county."""
    return BusinessQuestions(Tables(spark, data_dir)).county_loan_summary()


def delinquency_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the average serious delinquency rate by county and month."""
    return BusinessQuestions(Tables(spark, data_dir)).delinquency_trend()


def rate_by_minority_pct(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the average interest rate by tract minority percentage."""
    return BusinessQuestions(Tables(spark, data_dir)).rate_by_minority_pct()


def ltv_by_underserved(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the loan count and average loan-to-value (LTV) ratio by underserved status."""
    return BusinessQuestions(Tables(spark, data_dir)).ltv_by_underserved()


def income_by_tract(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the average borrower income and loan count by tract number."""
    return BusinessQuestions(Tables(spark, data_dir)).income_by_tract()


def race_by_tract(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count loans by tract number and borrower race."""
    return BusinessQuestions(Tables(spark, data_dir)).race_by_tract()


def dti_by_underserved(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the average debt-to-income (DTI) category by underserved status."""
    return BusinessQuestions(Tables(spark, data_dir)).dti_by_underserved()


def delinquency_by_county_type(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the average early and serious delinquency rates by county."""
    return BusinessQuestions(Tables(spark, data_dir)).delinquency_by_county_type()


def rate_by_underserved(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the average interest rate by underserved status."""
    return BusinessQuestions(Tables(spark, data_dir)).rate_by_underserved()


def serious_delinquency_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank counties by their average serious delinquency rate across all months."""
    return BusinessQuestions(Tables(spark, data_dir)).serious_delinquency_ranking()


def enterprise_terms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the average interest rate and LTV by enterprise and underserved status."""
    return BusinessQuestions(Tables(spark, data_dir)).enterprise_terms()


def county_terms_vs_delinquency(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare average loan terms with the serious delinquency rate for each county."""
    return BusinessQuestions(Tables(spark, data_dir)).county_terms_vs_delinquency()
