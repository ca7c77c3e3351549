"""Pieces of DuckDB SQL that several of the ``*_sql`` modules use.

They favour the literal definition over speed, and methods other than the jobs' own.
"""

from collections.abc import Sequence

IN_AREA = "state_fips = 17 AND cbsa_metro_code = 16980"
COHORT = """CASE area_concentrated_poverty
    WHEN 1 THEN 'Underserved' WHEN 0 THEN 'Non-Underserved' END"""
ENTERPRISE_NAME = "CASE enterprise WHEN 1 THEN 'FNMA' WHEN 2 THEN 'FHLMC' END"

TRACT_KEY = "state_fips, county_fips, tract_2020"
HAS_TRACT = (
    "state_fips IS NOT NULL AND county_fips IS NOT NULL AND tract_2020 IS NOT NULL"
)
MEASURES = """income_annual, ltv, dti_cat, rate_orig, upb_orig, property_value, term_orig,
    purpose_ctf"""
TRACT_ATTRIBUTES = """tract_minority_pct, tract_income_med, tract_income_ratio,
    area_concentrated_poverty, area_high_opp"""
BORROWER_CODES = "race1_borr, ethnicity_borr, sex_borr, age_borr_cat, fthb"
LOAN_EXTRACT = f"""record_num_sf_ctf, enterprise, state_fips, county_fips, cbsa_metro_code,
    tract_2020, {MEASURES}"""

BORROWER_JOIN_CONDITION = " AND ".join(
    f"b.{code} IS NOT DISTINCT FROM l.{code}" for code in BORROWER_CODES.split(", ")
)

RESOLVED_LOANS = f"""(
    SELECT l.*,
        (SELECT min(borrower_id) FROM wh_borrowers b WHERE {BORROWER_JOIN_CONDITION}) AS borrower_id,
        (SELECT min(tract_id) FROM wh_tracts t JOIN wh_counties c USING (county_id)
         WHERE c.state_fips = l.state_fips AND c.county_fips = l.county_fips
           AND t.tract_2020 = l.tract_2020) AS tract_id,
        (SELECT min(cbsa_id) FROM wh_metros m
         WHERE m.cbsa_metro_code = l.cbsa_metro_code) AS cbsa_id,
        CASE WHEN enterprise IN (1, 2) THEN enterprise END AS enterprise_id
    FROM loan_records l
)"""

FIPS = r"""TRY_CAST(regexp_extract(trim(replace(fips_code, '''', ''), ' '),
    '^\+?([0-9]+)(\.0*)?$', 1) AS BIGINT)"""
MONTH_COLUMNS = "COLUMNS('^m_[0-9]{4}_(0?[1-9]|1[0-2])$')"


def union_releases_sql(query: str) -> str:
    """The rows of a query over each wide table in turn, which it calls ``wide``, with the type."""
    parts = (
        f"""(WITH wide AS (FROM delinquency_{kind})
             SELECT '{kind}' AS delinquency_type, * FROM ({query}))"""
        for kind in ("30_89", "90_plus")
    )
    return f"({' UNION ALL '.join(parts)})"


REGIONS = union_releases_sql(f"""
    SELECT region_type, state_abbr, region_name, fips_code, {FIPS} AS fips,
           fips // 1000 AS state_fips, fips % 1000 AS county_fips,
           list_value(*{MONTH_COLUMNS}) AS cells
    FROM wide""")

RELEASE_CELLS = union_releases_sql(f"""
    SELECT fips_code, region_name, {FIPS} // 1000 AS state_fips, {FIPS} % 1000 AS county_fips,
           strptime(header, 'm_%Y_%m')::DATE AS year_month,
           CASE WHEN NOT isnan(given) THEN given END AS cell,
           TRY_CAST(given::VARCHAR AS DECIMAL(6, 3)) AS delinquency_rate
    FROM wide UNPIVOT INCLUDE NULLS (given FOR header IN ({MONTH_COLUMNS}))""")

LATEST_CORRECTIONS = """(
    SELECT * FROM loan_corrections WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY enterprise, record_num_sf_ctf ORDER BY issued_at DESC, correction_id DESC) = 1
)"""

FEATURES = (
    "income_annual / 1000",
    "ltv",
    "dti_cat",
    "area_concentrated_poverty",
    "tract_minority_pct",
    "tract_income_ratio",
    "enterprise",
)
TERM_LABEL = """['Intercept', 'Income ($K)', 'LTV', 'DTI', 'Underserved Tract', 'Minority %',
    'Income Ratio', 'Enterprise'][i + 1]"""

COMPLETE_CASES = f"""(
    SELECT * FROM loan_records
    WHERE rate_orig IS NOT NULL AND {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)}
)"""


def scaled_integer_sql(column: str) -> str:
    """A measure in ten-thousandths, as an integer."""
    return f"({column}::DECIMAL(30, 4) * 10000)::HUGEINT"


def exact_mean_sql(column: str) -> str:
    """A mean for which equal fractions give equal doubles."""
    return f"(sum({scaled_integer_sql(column)})::DOUBLE / (10000 * count({column})))"


def round_fraction_sql(numerator: str, denominator: str, places: int) -> str:
    """A fraction of integers, rounded half away from zero."""
    units = f"(2 * abs({numerator}) * {10**places} + ({denominator})) // (2 * ({denominator}))"
    return f"(sign({numerator})::DOUBLE * ({units})::DOUBLE / {10**places})"


def rounded_mean_sql(column: str, places: int) -> str:
    """The exact mean of a measure, rounded once."""
    return round_fraction_sql(
        f"sum({scaled_integer_sql(column)})",
        f"10000::HUGEINT * count({column})",
        places,
    )


def two_sided_p_value_sql(t_stat: str, degrees: str, floor: float) -> str:
    """The Student t tail probability, by integrating the density on a logarithmic grid."""

    def tail(start: str) -> str:
        density = (
            f"-({degrees} + 1) / 2 * ln(1 + ({start} + exp(u / 10)) ** 2 / ({degrees}))"
        )
        return f"list_sum([exp(u / 10 + {density}) FOR u IN range(-400, 400)])"

    p_value = f"{tail(f'abs({t_stat})')} / {tail('0')}"
    return f"if({t_stat} IS NULL, NULL, if({p_value} < {floor}, 0, {p_value}))"


def stars(otherwise: str) -> str:
    """The stars of the column ``p_value``."""
    return f"""CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**'
        WHEN p_value < 0.05 THEN '*' WHEN p_value IS NOT NULL THEN {otherwise} END"""


def ttest_sql(rows: str, column: str, keys: str = "") -> str:
    """The pooled t-test of a column between the poverty flags. ``keys`` end in a comma."""
    sides = ", ".join(
        f"""count({column}) FILTER (area_concentrated_poverty = {flag}) AS n{flag},
            sum({scaled_integer_sql(column)}) FILTER (area_concentrated_poverty = {flag}) AS sum{flag},
            var_pop({column}) FILTER (area_concentrated_poverty = {flag}) AS var{flag}"""
        for flag in (1, 0)
    )
    return f"""(
        SELECT *, {two_sided_p_value_sql("t_stat", "n1 + n0 - 2", 1e-300)} AS p_value
        FROM (
            SELECT *, (sum1 * n0 - sum0 * n1)::DOUBLE / (10000::DOUBLE * n1 * n0) AS difference,
                nullif((var1 * n1 + var0 * n0) / nullif(n1 + n0 - 2, 0), 0) AS pooled,
                difference / sqrt(pooled * (1 / n1 + 1 / n0)) AS t_stat
            FROM (SELECT {keys} {sides} FROM {rows} GROUP BY ALL)
        )
    )"""


def loan_term_ttests_sql(rows: str) -> str:
    """:func:`ttest` for each of the four loan terms, named in ``metric``."""
    terms = ("rate_orig", "ltv", "dti_cat", "income_annual")
    tests = (
        f"SELECT '{term}' AS metric, * FROM {ttest_sql(rows, term)}" for term in terms
    )
    return f"({' UNION ALL '.join(tests)})"


def least_squares_sql(
    rows: str, features: Sequence[str], target: str, group: str = "0"
) -> str:
    """Per ``grp`` and term ``i`` (0 is the intercept): ``coefficient`` and ``variance_factor``.

    Each row also has the group's ``n``, ``sse`` and ``sst``. This is the sweep operator (Goodnight,
    1979) on the scatter matrix; a feature that depends on earlier ones makes the figures null.
    """
    y = len(features) + 1
    variables = ", ".join(f"({name})::DOUBLE" for name in (*features, target))
    matrix = f"""
        SELECT grp, i, j, count(*) AS n, var_pop(x[{y}]) * count(*) AS sst,
            CASE WHEN i + j = 0 THEN -1 / count(*) WHEN i * j = 0 THEN avg(x[i + j])
                 ELSE covar_pop(x[i], x[j]) * count(*) END AS v, v AS unswept
        FROM (SELECT *, unnest(range({y + 1})) AS j
              FROM (SELECT {group} AS grp, [{variables}] AS x, unnest(range({y + 1})) AS i
                    FROM {rows}))
        GROUP BY grp, i, j"""
    for k in range(1, y):
        matrix = f"""
        SELECT grp, i, j, n, sst, unswept,
            CASE WHEN i = {k} AND j = {k} THEN -1 / p WHEN {k} IN (i, j) THEN v / p
                 ELSE v - a * b / p END AS v
        FROM (SELECT *,
                max(v) FILTER (i = {k} AND j = {k} AND v > 1e-9 * unswept)
                    OVER (PARTITION BY grp) AS p,
                max(v) FILTER (j = {k}) OVER (PARTITION BY grp, i) AS a,
                max(v) FILTER (i = {k}) OVER (PARTITION BY grp, j) AS b
              FROM ({matrix}))"""
    return f"""(
        SELECT grp, i, n, sst, max(v) FILTER (j = {y}) AS coefficient,
            -max(v) FILTER (j = i) AS variance_factor,
            greatest(max(coefficient) FILTER (i = {y}) OVER (PARTITION BY grp), 0) AS sse
        FROM ({matrix}) GROUP BY grp, i, n, sst QUALIFY i < {y}
    )"""


def county_metrics_sql(loans: str) -> str:
    """The stored counties that have both an underserved share and a serious delinquency rate."""
    return f"""(
        SELECT * FROM wh_counties
        JOIN (
            SELECT state_fips, county_fips,
                count(*) FILTER (area_concentrated_poverty = 1) AS underserved_loans,
                underserved_loans / nullif(count(*) FILTER (area_concentrated_poverty IN (0, 1)), 0)
                    AS pct_underserved,
                {exact_mean_sql("rate_orig")} AS avg_rate, {exact_mean_sql("ltv")} AS avg_ltv,
                {exact_mean_sql("dti_cat")} AS avg_dti, {exact_mean_sql("income_annual")} AS avg_income,
                count(rate_orig) AS total_loans
            FROM {loans} GROUP BY state_fips, county_fips
        ) USING (state_fips, county_fips)
        JOIN (
            SELECT county_id, {exact_mean_sql("delinquency_rate")} AS avg_90_delinq
            FROM wh_delinquency WHERE delinquency_type = '90_plus' GROUP BY county_id
        ) USING (county_id)
        WHERE pct_underserved IS NOT NULL AND avg_90_delinq IS NOT NULL
    )"""


def county_profiles_sql(loans: str) -> str:
    """The named counties of :func:`county_figures` that lack no figure."""
    return f"""(
        SELECT * FROM {county_metrics_sql(loans)}
        WHERE county_name IS NOT NULL AND avg_rate + avg_ltv + avg_dti + avg_income IS NOT NULL
    )"""


def cohort_histogram_sql(column: str) -> str:
    """The loans of both cohorts in 50 shared bins of a measure."""
    return f"""
    WITH kept AS (
        SELECT {COHORT} AS underserved, {scaled_integer_sql(column)} AS v, min(v) OVER () AS low,
               max(v) OVER () - min(v) OVER () AS span
        FROM loan_records WHERE {column} IS NOT NULL AND area_concentrated_poverty IN (0, 1)
    ), bins AS (
        SELECT *, unnest(['Underserved', 'Non-Underserved']) AS underserved
        FROM (SELECT *, unnest(range(1, if(span = 0, 2, 51)))::INT AS bin_no
              FROM (SELECT DISTINCT low, span FROM kept))
    )
    SELECT b.underserved, bin_no, (b.low * 50 + b.span * (bin_no - 1)) / 500000 AS bin_low,
           (b.low * 50 + b.span * bin_no) / 500000 AS bin_high, count(v) AS loans
    FROM bins b LEFT JOIN kept k ON k.underserved = b.underserved
        AND bin_no = if(k.span = 0, 1, least((v - k.low) * 50 // k.span + 1, 50))
    GROUP BY ALL"""
