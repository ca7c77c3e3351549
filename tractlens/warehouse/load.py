"""Load staged tables with preassigned IDs into the warehouse, enforcing its constraints."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.concurrency import run_concurrently
from tractlens.etl.dimensions import build_enterprise_dimension
from tractlens.functions.codes import matching_condition_names
from tractlens.functions.csv_text import quoted
from tractlens.operators.joins import lookup_join
from tractlens.operators.reshape import union_with_labels
from tractlens.sources.filesystem import Folder
from tractlens.sources.releases import Release
from tractlens.warehouse.integrity import require_clean, row_faults
from tractlens.warehouse.model import LOAD_LOG, TABLES, Table

# Tables are grouped in dependency order: each group references only tables loaded earlier.
_LOAD_ORDER = (
    ("dim_cbsa", "dim_borrower", "dim_county"),
    ("dim_tract", "fact_delinquency"),
    ("fact_loans",),
)


def load_staged(release: Release, staged: Mapping[str, DataFrame]) -> None:
    """Load valid staged rows and write the rest to ``<table>_quarantine`` with their ``violations``.

    Foreign keys are validated against accepted rows, so quarantining a row cascades to its child
    rows. Duplicate IDs make references ambiguous and fail the load.
    """
    release.withdraw(release.tables.keys() & {LOAD_LOG})
    release.write("dim_enterprise", build_enterprise_dimension(release.spark))
    for group in _LOAD_ORDER:
        run_concurrently(
            release.spark,
            *(partial(_load_table, release, name, staged[name]) for name in group),
        )
    id_only_specs = {name: Table(TABLES[name].columns) for name in staged}
    require_clean({name: release.read(name) for name in staged}, id_only_specs)


def compute_load_totals(release: Release, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Count staged, published and quarantined rows per ``table_name``."""
    dfs_by_metric = {
        "rows_in": staged,
        "rows_published": {name: release.read(name) for name in staged},
        "rows_quarantined": {
            name: release.read(f"{name}_quarantine") for name in staged
        },
    }
    labeled_dfs = {
        name: union_with_labels(
            {metric: dfs[name].select() for metric, dfs in dfs_by_metric.items()},
            "side",
        )
        for name in staged
    }
    count_exprs = [
        F.count_if(F.col("side") == metric).alias(metric) for metric in dfs_by_metric
    ]
    return union_with_labels(
        {name: df.agg(*count_exprs) for name, df in labeled_dfs.items()}, "table_name"
    )


def register_views(release: Release, database: str | None = None) -> None:
    """Register each warehouse table in the release as a SQL view of the same name.

    Views are persistent if ``database`` is given, and session-scoped temporary views otherwise.
    """
    spark = release.spark
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name in TABLES.keys() & release.tables.keys():
        df = release.read(name)
        if database:
            quoted_paths = (
                quoted(Folder(spark, path).qualified()) for path in release.paths(name)
            )
            queries = (
                f"SELECT {', '.join(df.columns)} FROM parquet.{uri}"
                for uri in quoted_paths
            )
            view_name = f"{quoted(database)}.{name}"
            spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS {' UNION ALL '.join(queries)}"
            )
        else:
            df.createOrReplaceTempView(name)


def _load_table(release: Release, name: str, rows: DataFrame) -> None:
    violation_conditions = row_faults(TABLES[name], rows.columns)
    joined_df = rows
    for fk in TABLES[name].foreign_keys:
        if fk.column in rows.columns:
            parent_ids = release.read(fk.parent).selectExpr(
                fk.column, f"true AS {fk.name}"
            )
            joined_df = lookup_join(joined_df, parent_ids, [fk.column])
            violation_conditions[fk.name] = (
                f"{fk.column} IS NOT NULL AND {fk.name} IS NULL"
            )
    release.write_screened(
        name,
        joined_df.withColumn(
            "violations", matching_condition_names(violation_conditions)
        ),
        fault="violations",
        accepted_columns=rows.columns,
        quarantined_columns=[*rows.columns, "violations"],
    )
