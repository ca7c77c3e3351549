"""Column expressions for mapping codes to labels and parsing county FIPS codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNTIES_PER_STATE = 1000


def decode(column: str, labels: Mapping) -> Column:
    """Map a code column to its labels. Unknown codes map to null."""
    map_args = [F.lit(item) for pair in labels.items() for item in pair]
    return F.try_element_at(F.create_map(*map_args), F.col(column))


def strip_apostrophes(column: str) -> Column:
    """Remove apostrophes, which are used to stop spreadsheets from dropping leading zeros."""
    return F.replace(F.col(column), F.lit("'"), F.lit(""))


def to_number_or_null(column: str) -> Column:
    """Parse a string column as a double, returning null for non-numeric values.

    Ignores apostrophes and accepts an optional sign, fraction and exponent.
    """
    # A plain cast would also accept NaN, hexadecimal numbers and type suffixes such as "1d".
    pattern = r"(?i)\A\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf(?:inity)?))\s*\z"
    return F.regexp_extract(strip_apostrophes(column), pattern, 1).try_cast("double")


def parse_fips(column: str) -> Column:
    """Parse a FIPS code such as ``'17031'`` or ``17031.0`` as an integer, or null if malformed."""
    digits = F.regexp_extract(
        strip_apostrophes(column), r"\A *\+?([0-9]+)(?:\.0*)? *\z", 1
    )
    return digits.try_cast("bigint")


def compose_fips(state_column: str, county_column: str) -> Column:
    """Build the full county FIPS code: the state code followed by three county digits."""
    return F.col(state_column) * _COUNTIES_PER_STATE + F.col(county_column)


def split_fips(fips: Column) -> dict[str, Column]:
    """Split a full county FIPS code into ``state_fips`` and ``county_fips`` columns."""
    return {
        "state_fips": F.call_function("div", fips, F.lit(_COUNTIES_PER_STATE)),
        "county_fips": fips % _COUNTIES_PER_STATE,
    }


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the SQL conditions that are true, or null if none are."""
    names = ", ".join(
        f"if({cond}, '{name}', NULL)" for name, cond in conditions.items()
    )
    return F.expr(
        f"if({' OR '.join(conditions.values())}, concat_ws(',', {names}), NULL)"
    )
