"""SQL expression builders for parsing CSV fields and numbers inside the JVM.

``from_csv`` needs one schema for all rows and silently accepts unclosed quotes, so it cannot report
why a line is malformed. These functions take and return SQL strings: they are applied to dozens of
columns, and one ``selectExpr`` is far cheaper to build than hundreds of ``Column`` calls.
"""

from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

# Strings that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")

INTEGER = r"[+-]?[0-9]+"
WHOLE_NUMBER = INTEGER + r"(?:\.0+)?"
PLAIN_DECIMAL = INTEGER + r"(?:\.[0-9]+)?"
SCIENTIFIC_DECIMAL = PLAIN_DECIMAL + r"(?:[eE][+-]?[0-9]+)?"
DATE = r"[0-9]{4}-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T]00:00:00)?)?"

# Possessive quantifiers keep matching linear and free of recursion on fields of any length.
_FIELD_AND_COMMA = r'((?:[^,"]++|"[^"]*+")*+),'


def split_fields(line: str) -> str:
    """Split a CSV line into unquoted fields. Evaluates to null if a quote is unclosed."""
    quoted_fields = f"regexp_extract_all({line} || ',', r'{_FIELD_AND_COMMA}')"
    unquoted = (
        """replace(regexp_replace(field, r'(?s)\\A *"(.*)" *\\z', '$1'), '""', '"')"""
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN regexp_count({line}, '"') % 2 = 0 THEN transform({quoted_fields}, field -> {unquoted})
    END"""


def present(field: str) -> str:
    """Trim a field and convert missing-value markers to null."""
    return f"if(trim({field}) IN {MISSING_MARKERS}, NULL, trim({field}))"


def matches(expr: str, pattern: str) -> str:
    """Return a predicate that checks whether the entire string matches the pattern."""
    return rf"({expr} RLIKE r'\A{pattern}\z')"


def parse(expr: str, data_type: DataType) -> str:
    """Cast a string expression to ``data_type``. Invalid values become null.

    Decimals round half away from zero and become null on overflow. Integers accept ``36.0`` but not
    ``36.5``. A date without a day defaults to the first of the month.
    """
    if isinstance(data_type, IntegralType):
        expr = (
            f"if({matches(expr, WHOLE_NUMBER)}, substring_index({expr}, '.', 1), NULL)"
        )
    elif isinstance(data_type, DecimalType):
        expr = f"if({matches(expr, PLAIN_DECIMAL)}, {expr}, NULL)"
    elif isinstance(data_type, DateType):
        expr = f"if({matches(expr, DATE)}, {expr}, NULL)"
    return f"try_cast({expr} AS {data_type.simpleString()})"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
