"""Warehouse queries that answer the twelve business questions.

All joins are inner joins. Nulls form their own group and sort as the largest value. Sentinel values
for missing data, such as an LTV of 999, are included in averages.

Fact tables are pre-aggregated to sums and counts per tract or county before joining to dimensions.
Join cost is therefore independent of a tract's loan count, and several queries share one aggregate.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.domain import POVERTY_FLAG, TERMS
from tractlens.etl.delinquency import serious
from tractlens.functions.exact import mean, merged_mean, partial_means
from tractlens.operators.joins import lookup_join
from tractlens.sources.tables import Tables


class BusinessQuestions:
    """Business queries over one warehouse, given its ``wh_`` tables keyed by name."""

    def __init__(self, tables: Tables | Mapping[str, DataFrame]):
        self._tables = tables

    @cached_property
    def tract_totals(self) -> DataFrame:
        """Loan term sums and counts for each tract with loans, joined to the tract attributes."""
        return self._loan_totals("tract_id").join(self._tables["wh_tracts"], "tract_id")

    @cached_property
    def delinquency_totals(self) -> DataFrame:
        """Rate sums and counts per county and delinquency type, joined to the county name."""
        return self._named(self._rate_totals("county_id", "delinquency_type"))

    def answers(self) -> dict[str, DataFrame]:
        """Return the results of all twelve queries, keyed by name."""
        queries = (
            self.county_loan_summary,
            self.delinquency_trend,
            self.rate_by_minority_pct,
            self.ltv_by_underserved,
            self.income_by_tract,
            self.race_by_tract,
            self.dti_by_underserved,
            self.delinquency_by_county_type,
            self.rate_by_underserved,
            self.serious_delinquency_ranking,
            self.enterprise_terms,
            self.county_terms_vs_delinquency,
        )
        return {query.__name__: query() for query in queries}

    def county_loan_summary(self) -> DataFrame:
        """Return loan count and mean rate, LTV and income per county name, highest count first."""
        return (
            self._named(self._county_totals())
            .groupBy("county_name")
            .agg(
                _total_loans(),
                merged_mean("rate_orig").alias("avg_interest_rate"),
                merged_mean("ltv").alias("avg_ltv"),
                merged_mean("income_annual").alias("avg_income"),
            )
            .orderBy(F.desc("total_loans"), "county_name")
        )

    def delinquency_trend(self) -> DataFrame:
        """Return the mean serious delinquency rate per county name and month, sorted by month."""
        # Rates are already at county-month grain, so pre-aggregating would not help.
        rates = serious(self._tables["wh_delinquency"])
        county_names = self._tables["wh_counties"].select("county_id", "county_name")
        return (
            lookup_join(rates, county_names, ["county_id"], "inner")
            .groupBy("county_name", "year_month")
            .agg(mean(rates, "delinquency_rate").alias("avg_delinquency"))
            .orderBy(F.asc_nulls_last("year_month"), "county_name")
        )

    def rate_by_minority_pct(self) -> DataFrame:
        """Return the mean rate for each distinct tract minority percentage."""
        return (
            self.tract_totals.groupBy("tract_minority_pct")
            .agg(merged_mean("rate_orig").alias("avg_rate"))
            .orderBy(F.asc_nulls_last("tract_minority_pct"))
        )

    def ltv_by_underserved(self) -> DataFrame:
        """Return the loan count and mean loan-to-value ratio per poverty flag."""
        return (
            self.tract_totals.groupBy(POVERTY_FLAG)
            .agg(_total_loans(), merged_mean("ltv", 2).alias("avg_ltv"))
            .orderBy(F.asc_nulls_last(POVERTY_FLAG))
        )

    def income_by_tract(self) -> DataFrame:
        """Return mean income and loan count per tract number across counties, highest income first."""
        return (
            self.tract_totals.groupBy("tract_2020")
            .agg(merged_mean("income_annual", 2).alias("avg_income"), _total_loans())
            .orderBy(F.desc_nulls_first("avg_income"), "tract_2020")
        )

    def race_by_tract(self) -> DataFrame:
        """Count loans per tract number and borrower race."""
        return (
            self._tables["wh_loans"]
            .join(self._tables["wh_borrowers"], "borrower_id")
            .groupBy("tract_id", "race1_borr")
            .agg(F.count("*").alias("loans"))
            .join(self._tables["wh_tracts"], "tract_id")
            .groupBy("tract_2020", "race1_borr")
            .agg(_total_loans())
            .orderBy("tract_2020", F.asc_nulls_last("race1_borr"))
        )

    def dti_by_underserved(self) -> DataFrame:
        """Return the mean debt-to-income category per poverty flag."""
        by_flag = self.tract_totals.groupBy(POVERTY_FLAG)
        return by_flag.agg(merged_mean("dti_cat", 2).alias("avg_dti_category"))

    def delinquency_by_county_type(self) -> DataFrame:
        """Return the mean delinquency rate per county name and delinquency type."""
        return (
            self.delinquency_totals.groupBy("county_name", "delinquency_type")
            .agg(merged_mean("delinquency_rate", 2).alias("avg_delinquency"))
            .orderBy(F.asc_nulls_last("county_name"), "delinquency_type")
        )

    def rate_by_underserved(self) -> DataFrame:
        """Return the mean interest rate per poverty flag."""
        by_flag = self.tract_totals.groupBy(POVERTY_FLAG)
        return by_flag.agg(merged_mean("rate_orig", 3).alias("avg_interest_rate"))

    def serious_delinquency_ranking(self) -> DataFrame:
        """Return the mean serious delinquency rate per county name, highest first."""
        return (
            serious(self.delinquency_totals)
            .groupBy("county_name")
            .agg(merged_mean("delinquency_rate", 2).alias("avg_90_plus_rate"))
            .orderBy(F.desc_nulls_first("avg_90_plus_rate"), "county_name")
        )

    def enterprise_terms(self) -> DataFrame:
        """Return the mean rate and LTV per enterprise and poverty flag."""
        return (
            self._loan_totals("tract_id", "enterprise_id")
            .join(self._tables["wh_tracts"], "tract_id")
            .groupBy("enterprise_id", POVERTY_FLAG)
            .agg(
                merged_mean("rate_orig", 3).alias("avg_rate"),
                merged_mean("ltv", 2).alias("avg_ltv"),
            )
            .orderBy(F.asc_nulls_last("enterprise_id"), F.asc_nulls_last(POVERTY_FLAG))
        )

    def county_terms_vs_delinquency(self) -> DataFrame:
        """Return mean loan terms and the mean serious delinquency rate per county name.

        Means are taken over all (loan, month) pairs within a county. To avoid a many-to-many join,
        each side's county totals are weighted by the other side's row count.
        """
        return (
            self.county_pairs()
            .groupBy("county_name")
            .agg(
                merged_mean("ltv", 2, weight="months").alias("avg_ltv"),
                merged_mean("dti_cat", 2, weight="months").alias("avg_dti"),
                merged_mean("rate_orig", 3, weight="months").alias("avg_rate"),
                merged_mean("delinquency_rate", 2, weight="loans").alias(
                    "avg_90_plus_rate"
                ),
            )
            .orderBy(F.desc_nulls_first("avg_90_plus_rate"), "county_name")
        )

    def county_pairs(self) -> DataFrame:
        """Join loan totals to serious delinquency totals for counties that have both."""
        return self._county_totals().join(serious(self.delinquency_totals), "county_id")

    def _loan_totals(self, *keys: str) -> DataFrame:
        loans = self._tables["wh_loans"]
        return loans.groupBy(*keys).agg(
            F.count("*").alias("loans"), *partial_means(loans, *TERMS)
        )

    def _county_totals(self) -> DataFrame:
        metric_cols = [
            "loans",
            *(f"{term}_{stat}" for term in TERMS for stat in ("sum", "count")),
        ]
        by_county = self.tract_totals.groupBy("county_id")
        return by_county.agg(*(F.sum(name).alias(name) for name in metric_cols))

    def _rate_totals(self, *keys: str) -> DataFrame:
        rates = self._tables["wh_delinquency"]
        partial_aggs = partial_means(rates, "delinquency_rate")
        return rates.groupBy(*keys).agg(F.count("*").alias("months"), *partial_aggs)

    def _named(self, df: DataFrame) -> DataFrame:
        county_names = self._tables["wh_counties"].select("county_id", "county_name")
        return df.join(county_names, "county_id")


def _total_loans() -> Column:
    return F.sum("loans").alias("total_loans")
