"""Write CSV files for database loads and compute control totals to reconcile them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from tractlens.domain import DELINQUENCY_TYPES, ENTERPRISE_NAMES
from tractlens.functions.codes import decode
from tractlens.operators.reshape import explode_entries, union_with_labels
from tractlens.schemas import COLUMN_TYPES
from tractlens.sources.releases import Release
from tractlens.warehouse.model import TABLES

_LOAN_FILES = [
    *(f"loans_{name.lower()}" for name in ENTERPRISE_NAMES.values()),
    "loans_other",
]
_DELINQUENCY_FILES = [f"delinquency_{type_name}" for type_name in DELINQUENCY_TYPES]

_TOTAL_TYPE = "decimal(38, 4)"


def write_tracts(release: Release, tracts: DataFrame) -> None:
    """Write the tract load file."""
    release.write("tracts", tracts.select(_get_non_id_columns("dim_tract")), "csv")


def write_loans(release: Release, facts: DataFrame) -> None:
    """Write one file per enterprise, plus one for loans with no known enterprise, in one pass."""
    enterprise_index = decode(
        "enterprise_id", {code: i for i, code in enumerate(ENTERPRISE_NAMES)}
    )
    file_index = F.coalesce(enterprise_index, F.lit(len(ENTERPRISE_NAMES)))
    release.write_split(
        facts,
        file_index,
        dict.fromkeys(_LOAN_FILES, _get_non_id_columns("fact_loans")),
        "csv",
    )


def write_delinquency(release: Release, facts: DataFrame) -> None:
    """Write one file per delinquency type, in one pass."""
    file_index = decode(
        "delinquency_type", {name: i for i, name in enumerate(DELINQUENCY_TYPES)}
    )
    columns_by_file = dict.fromkeys(
        _DELINQUENCY_FILES, _get_non_id_columns("fact_delinquency")
    )
    release.write_split(facts, file_index, columns_by_file, "csv")


def compute_column_totals(release: Release) -> DataFrame:
    """Compute the row count, null count and exact sum for every column of every load file.

    Dates are summed as days since the Unix epoch.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        metrics = {
            name: {
                "column_no": F.lit(column_no),
                "row_count": F.count("*"),
                "null_count": F.count_if(F.isnull(name)),
                "control_total": F.sum(_as_number(name).cast(_TOTAL_TYPE)),
            }
            for column_no, name in enumerate(df.columns, 1)
        }
        return df.select(explode_entries("column_name", metrics))

    files = ["tracts", *_LOAN_FILES, *_DELINQUENCY_FILES]
    return union_with_labels(
        {name: aggregate(release.read(name)) for name in files}, "load_file"
    )


def _get_non_id_columns(table: str) -> list[str]:
    """Return the table's columns except the id, which the database generates."""
    return list(TABLES[table].columns[1:])


def _as_number(column: str) -> Column:
    if isinstance(COLUMN_TYPES[column], DateType):
        return F.unix_date(column)
    return (
        F.col(column) if isinstance(COLUMN_TYPES[column], NumericType) else F.lit(None)
    )
