"""Schema enforcement and type coercion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructType,
)

from tractlens.errors import SourceError
from tractlens.functions import csv_text
from tractlens.functions.csv_text import quoted


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the schema's columns by name and cast them to their declared types.

    A missing column raises immediately. A value that cannot be cast fails the job that reads it.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in source_types]
    if missing:
        raise SourceError(f"{source} lacks the columns {', '.join(missing)}.")

    def strict_cast_sql(name: str, target_type: DataType) -> str:
        if source_types[name] == target_type:
            return quoted(name)
        if isinstance(source_types[name], IntegralType) and isinstance(
            target_type, LongType
        ):
            # Widening cannot fail, and a plain cast preserves predicate pushdown.
            return f"bigint(`{name}`) AS `{name}`"
        error_sql = f"raise_error('{name} is not a {target_type.simpleString()}: ' || string(given))"
        cast_sql = f"coalesce({_try_cast_sql('given', source_types[name], target_type)}, {error_sql})"
        expr = _nan_to_null_sql(quoted(name), source_types[name])
        return f"transform(array({expr}), given -> nvl2(given, {cast_sql}, NULL))[0] AS `{name}`"

    return df.selectExpr(
        *(strict_cast_sql(field.name, field.dataType) for field in schema)
    )


def coerce_to_schema(
    df: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns, the schema's columns cast to their types, and ``bad_columns``.

    Decimals are rounded to their scale. Invalid numbers, overflowing values and strings longer than
    their ``max_lengths`` entry become null. ``bad_columns`` is a comma-separated list of the
    affected columns, or null for a valid row.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    raw_exprs, cast_exprs = {}, {}
    for field in schema:
        name, source_type = field.name, source_types[field.name]
        types_match = source_type == field.dataType
        raw_exprs[f"_given_{name}"] = (
            quoted(name) if types_match else _nan_to_null_sql(quoted(name), source_type)
        )
        cast_exprs[name] = _try_cast_sql(
            f"`_given_{name}`", source_type, field.dataType
        )
        if max_lengths and name in max_lengths:
            cast_exprs[name] = (
                f"if(length({cast_exprs[name]}) <= {max_lengths[name]}, {cast_exprs[name]}, NULL)"
            )
    failures_sql = ", ".join(
        f"if(`{name}` IS NULL AND `_given_{name}` IS NOT NULL, '{name}', NULL)"
        for name in sorted(schema.names)
    )
    return (
        df.selectExpr(*keep, *_without_codegen(raw_exprs))
        .selectExpr("*", *_without_codegen(cast_exprs))
        .selectExpr(
            *keep,
            *schema.names,
            f"nullif(concat_ws(',', {failures_sql}), '') AS bad_columns",
        )
    )


def _without_codegen(columns: Mapping[str, str]) -> list[str]:
    """Build a projection of the columns that is excluded from whole-stage code generation.

    Whole-stage codegen fuses the parsing of dozens of columns into one method that is too large to
    JIT-compile and takes more than twice as long. Spark generates code separately, in small
    methods, for a projection that contains a lambda.
    """
    first, *others = columns.items()
    wrapped = (first[0], f"transform(array({first[1]}), value -> value)[0]")
    return [f"{expr} AS {quoted(name)}" for name, expr in (wrapped, *others)]


def _nan_to_null_sql(expr: str, source_type: DataType) -> str:
    if isinstance(source_type, StringType):
        return csv_text.present(expr)
    return (
        f"nanvl({expr}, NULL)"
        if isinstance(source_type, FloatType | DoubleType)
        else expr
    )


def _try_cast_sql(expr: str, source_type: DataType, target_type: DataType) -> str:
    if isinstance(source_type, StringType):
        return csv_text.parse(expr, target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        expr = f"if({expr} % 1 = 0, {expr}, NULL)"
    return f"try_cast({expr} AS {target_type.simpleString()})"
