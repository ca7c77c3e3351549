"""Row filters that support predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(*columns: str) -> Column:
    """Match rows where all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_in(columns: Sequence[str], allowed_values: Sequence[Sequence[int]]) -> Column:
    """Build a multi-column IN predicate for integer columns. An empty list matches no rows."""
    conditions = (
        " AND ".join(
            f"`{name}` = {int(value)}"
            for name, value in zip(columns, values, strict=True)
        )
        for values in allowed_values
    )
    return F.expr(" OR ".join(conditions) or "false")
