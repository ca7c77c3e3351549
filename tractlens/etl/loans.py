"""Filter and label raw loans, and resolve their dimension ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.domain import COHORT_NAMES, ENTERPRISE_NAMES, POVERTY_FLAG
from tractlens.etl.dimensions import build_id_lookup
from tractlens.functions.codes import decode, matching_condition_names
from tractlens.functions.exact import exact_sum
from tractlens.operators.joins import join_null_safe, lookup_join
from tractlens.operators.sizing import prepare_lookup_table
from tractlens.schemas import (
    BORROWER_CODES,
    COUNTY_KEY,
    DIMENSION_IDS,
    LOAN_EXTRACT_COLUMNS,
    MEASURES,
    TRACT_ATTRIBUTES,
    TRACT_KEY,
)

FACT_ROW_COLUMNS = ("record_num_sf_ctf", *DIMENSION_IDS, *MEASURES)


def filter_by_metro(loans: DataFrame, state: int, metro: int) -> DataFrame:
    """Filter loans to the given state and metro area."""
    return loans.filter(
        (F.col("state_fips") == state) & (F.col("cbsa_metro_code") == metro)
    )


def is_underserved() -> Column:
    """Return a predicate for rows whose tract is flagged as underserved."""
    return F.col(POVERTY_FLAG) == 1


def has_cohort() -> Column:
    """Return a predicate for rows whose poverty flag maps to a known cohort."""
    return F.col(POVERTY_FLAG).isin(list(COHORT_NAMES))


def has_enterprise() -> Column:
    """Return a predicate for loans bought by a known enterprise."""
    return F.col("enterprise").isin(list(ENTERPRISE_NAMES))


def label_loans(loans: DataFrame) -> DataFrame:
    """Add ``enterprise_name`` and the ``underserved`` cohort label. Unknown codes map to null."""
    return loans.withColumns(
        {
            "enterprise_name": decode("enterprise", ENTERPRISE_NAMES),
            "underserved": decode(POVERTY_FLAG, COHORT_NAMES),
        }
    )


def add_county_names(df: DataFrame, county_list: DataFrame) -> DataFrame:
    """Add ``county_name`` to geographic aggregates, null for a county that is not listed."""
    return df.join(
        county_list.select(*COUNTY_KEY, "county_name"), list(COUNTY_KEY), "left"
    )


def enrich(loans: DataFrame, county_list: DataFrame) -> DataFrame:
    """Add county, enterprise and cohort labels, keeping each loan's own tract attributes."""
    joined = lookup_join(
        loans, county_list.select(*COUNTY_KEY, "county_name"), COUNTY_KEY
    )
    return label_loans(joined).select(
        *LOAN_EXTRACT_COLUMNS,
        *TRACT_ATTRIBUTES,
        "county_name",
        "enterprise_name",
        "underserved",
    )


class IdResolver:
    """Resolves the foreign keys of loans against a set of dimension tables.

    Tracts are matched on state, county and tract number, because tract numbers repeat across
    counties. County codes are joined to tracts first, so loans join to only one large dimension.
    """

    def __init__(
        self,
        borrowers: DataFrame,
        tracts: DataFrame,
        counties: DataFrame,
        metros: DataFrame,
    ):
        keyed_tracts = tracts.join(
            counties.select("county_id", *COUNTY_KEY), "county_id"
        )
        self._tract_ids = prepare_lookup_table(
            build_id_lookup(keyed_tracts, TRACT_KEY, "tract_id")
        )
        self._metro_ids = prepare_lookup_table(
            build_id_lookup(metros, ["cbsa_metro_code"], "cbsa_id")
        )
        self._borrowers = borrowers

    def resolve(
        self, loans: DataFrame, tract_counts: DataFrame | None = None
    ) -> DataFrame:
        """Add the four dimension ids, null if unmatched. No loan is dropped or duplicated.

        Pass ``tract_counts`` (a ``count`` per tract) to detect skewed keys without an extra scan.
        """
        return self._with_other_ids(
            lookup_join(loans, self._tract_ids, TRACT_KEY, counts=tract_counts)
        )

    def unresolved_by_enterprise(self, loans: DataFrame) -> DataFrame:
        """Run :func:`count_unresolved_ids` per enterprise, aggregating before the tract join."""
        # Only whether an id resolved matters here, so map every non-null id to 0.
        id_flags = [
            F.expr(f"{name} * 0 AS {name}")
            for name in DIMENSION_IDS
            if name != "tract_id"
        ]
        by_tract = self._with_other_ids(loans).groupBy(
            "enterprise", *TRACT_KEY, *id_flags
        )
        loan_counts = by_tract.agg(F.count("*").alias("copies"))
        resolved = loan_counts.join(self._tract_ids, list(TRACT_KEY), "left")
        return count_unresolved_ids(resolved, by="enterprise", weight="copies")

    def _with_other_ids(self, loans: DataFrame) -> DataFrame:
        return (
            with_borrower_id(loans, self._borrowers)
            .join(self._metro_ids, "cbsa_metro_code", "left")
            .withColumn("enterprise_id", F.when(has_enterprise(), F.col("enterprise")))
        )


def with_borrower_id(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Add ``borrower_id`` using a null-safe join on the borrower codes."""
    borrower_ids = build_id_lookup(borrowers, BORROWER_CODES, "borrower_id")
    return join_null_safe(loans, borrower_ids, BORROWER_CODES)


def missing_ids() -> Column:
    """Return the names of the ids :class:`IdResolver` left unresolved, or null if all resolved."""
    return matching_condition_names({name: f"{name} IS NULL" for name in DIMENSION_IDS})


def count_unresolved_ids(resolved: DataFrame, by: str, weight: str = "1") -> DataFrame:
    """Count all loans, loans missing each id and loans missing any id, per value of ``by``."""
    null_checks = {
        f"no_{name.removesuffix('_id')}": f"{name} IS NULL" for name in DIMENSION_IDS
    }
    conditions = {
        "loans": "true",
        **null_checks,
        "any_unresolved": " OR ".join(null_checks.values()),
    }
    counts = (
        F.expr(f"sum(if({cond}, {weight}, 0)) AS {name}")
        for name, cond in conditions.items()
    )
    return resolved.groupBy(by).agg(*counts)


def compute_control_totals(loans: DataFrame, *keys: str) -> DataFrame:
    """Compute counts and exact sums for reconciling a copy of the loans with its source."""
    return loans.groupBy(*keys).agg(
        F.count("*").alias("loans"),
        F.count("rate_orig").alias("rated_loans"),
        exact_sum(loans, "rate_orig").cast("decimal(16, 3)").alias("rate_total"),
        F.sum("upb_orig").alias("upb_total"),
    )
