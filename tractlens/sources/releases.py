"""Publish multiple tables atomically.

A job writes its tables to a new folder and then commits a small manifest that lists them::

    <location>/00000002-5f3a9c1e/fact_loans.parquet/...
    <location>/_commits/00000002.json

Readers use the latest manifest, so they see either all of a run's output or none of it. An
interrupted run has no effect, and a rerun replaces its tables without deleting any files. Tables
that a run does not write carry over unchanged, so multiple jobs can share a location.
"""

import itertools
import json
import logging
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractlens.concurrency import run_concurrently
from tractlens.errors import ConflictError, PublishError, SourceError
from tractlens.sources.csv_files import read_lossless_csv, write_lossless_csv
from tractlens.sources.filesystem import Folder
from tractlens.sources.workspace import new_temp_path

log = logging.getLogger(__name__)

_COMMITS_FOLDER = "_commits"
_MANIFEST_NAME = re.compile(r"(\d+)\.json")
_FOLDER_NAME = re.compile(r"(\d{8,})-[0-9a-f]{8}")


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry: its paths relative to the location, and how to read them."""

    paths: list[str]
    file_format: str
    schema: dict
    may_break_lines: bool = True


@dataclass
class Release:
    """A versioned snapshot of the tables at a location.

    ``last_batches`` maps each stream that writes to the location to the last micro-batch included
    in this release.
    """

    spark: SparkSession
    location: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:8])

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data folders."""
        if name not in self.tables:
            raise SourceError(f"{self.location} has no published table {name}.")
        return [f"{self.location}/{path}" for path in self.tables[name].paths]

    def read(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or some of its :meth:`paths`, as a snapshot unaffected by later writes."""
        paths = self.paths(name) if paths is None else list(paths)
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if table.file_format == "csv":
            return read_lossless_csv(self.spark, paths, schema, table.may_break_lines)
        return self.spark.read.load(paths, table.file_format, schema).to(schema)

    def read_all(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, listing their files concurrently."""
        dfs = run_concurrently(
            self.spark, *(partial(self.read, name) for name in names)
        )
        return dict(zip(names, dfs))

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Create or replace a table and return a DataFrame that reads the written files."""
        self.tables[name] = self._save(name, df, file_format, partition_by)
        return self.read(name)

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Write independent tables concurrently."""
        writes = (
            partial(self.write, name, df, file_format) for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)

    def write_split(
        self,
        df: DataFrame,
        table_index: Column,
        table_columns: Mapping[str, Sequence[str]],
        file_format: str = "parquet",
        append: bool = False,
    ) -> None:
        """Split a DataFrame into the tables in ``table_columns`` with one partitioned write.

        ``table_index`` is the zero-based index of each row's target table. CSV tables must all
        have the same columns.
        """
        select_exprs = []
        for name in dict.fromkeys(itertools.chain(*table_columns.values())):
            indices = [
                str(i)
                for i, columns in enumerate(table_columns.values())
                if name in columns
            ]
            masked_expr = f"if(part IN ({', '.join(indices)}), {name}, NULL) AS {name}"
            select_exprs.append(
                name if len(indices) == len(table_columns) else masked_expr
            )
        tagged_df = df.withColumn("part", table_index).selectExpr(*select_exprs, "part")
        saved = self._save(
            f"{next(iter(table_columns))}-split", tagged_df, file_format, "part"
        )

        output_dir = Folder(self.spark, self.location)
        for i, (name, columns) in enumerate(table_columns.items()):
            empty_df = df.select(*columns).filter("false")
            path = f"{saved.paths[0]}/part={i}"
            if output_dir.has(path):
                table = replace(saved, paths=[path], schema=_serialize_schema(empty_df))
            else:
                table = self._save(name, empty_df, file_format)
            self.tables[name] = self._extended(name, table) if append else table

    def write_screened(
        self,
        name: str,
        df: DataFrame,
        fault: str,
        accepted_columns: Sequence[str],
        quarantined_columns: Sequence[str],
        append: bool = False,
    ) -> None:
        """Write rows with a null ``fault`` to the table and the rest to ``<name>_quarantine``."""
        table_columns = {
            name: accepted_columns,
            f"{name}_quarantine": quarantined_columns,
        }
        self.write_split(
            df, F.isnotnull(fault).cast("int"), table_columns, append=append
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append to a table, or create it, without reading existing data. Schemas must match."""
        self.tables[name] = self._extended(name, self._save(name, df, "parquet"))

    def withdraw(self, names: Iterable[str]) -> None:
        """Drop tables written by earlier runs from this release without deleting their files."""
        for name in list(names):
            del self.tables[name]

    def refreshed(self) -> "Release":
        """Scan forward to the latest committed release without listing earlier manifests."""
        commits = Folder(self.spark, f"{self.location}/{_COMMITS_FOLDER}")
        version = self.number
        while commits.has(f"{version + 1:08d}.json"):
            version += 1
        return (
            self
            if version == self.number
            else _load_committed_release(self.spark, self.location, version)
        )

    def successor(self) -> "Release":
        """Return the next release, uncommitted and initialized with this release's tables."""
        return Release(
            self.spark,
            self.location,
            self.number + 1,
            dict(self.tables),
            dict(self.last_batches),
        )

    def commit(self) -> None:
        """Commit this release, or raise ``ConflictError`` if another run committed its version."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = json.dumps({"tables": tables, "last_batches": self.last_batches})
        commits = Folder(self.spark, f"{self.location}/{_COMMITS_FOLDER}")
        if not commits.create_text(f"{self.number:08d}.json", manifest):
            raise ConflictError(
                f"Another run published to {self.location} first; run again."
            )
        log.info(
            "Release %d of %s holds %s",
            self.number,
            self.location,
            ", ".join(sorted(tables)),
        )

    def _save(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: str | None = None,
    ) -> StoredTable:
        path = f"{self.number:08d}-{self.run_id}/{name}.{file_format}"
        table = StoredTable([path], file_format, _serialize_schema(df))
        if file_format == "csv":
            has_line_breaks = write_lossless_csv(
                df, f"{self.location}/{path}", partition_by
            )
            return replace(table, may_break_lines=has_line_breaks)
        df.write.save(f"{self.location}/{path}", file_format, partitionBy=partition_by)
        return table

    def _extended(self, name: str, appended: StoredTable) -> StoredTable:
        if (existing := self.tables.get(name)) is None:
            return appended
        if {*StructType.fromJson(appended.schema)} != {
            *StructType.fromJson(existing.schema)
        }:
            raise PublishError(f"{name} in {self.location} already has other columns.")
        return replace(existing, paths=existing.paths + appended.paths)


def current_release(spark: SparkSession, location: str) -> Release:
    """Return the latest committed release, or an empty release numbered 0 if there is none."""
    location = str(location).rstrip("/")
    commits = Folder(spark, f"{location}/{_COMMITS_FOLDER}")
    versions = [
        int(match[1])
        for match in map(_MANIFEST_NAME.fullmatch, commits.names())
        if match
    ]
    return (
        _load_committed_release(spark, location, max(versions))
        if versions
        else Release(spark, location)
    )


@contextmanager
def publishing(spark: SparkSession, location: str | None) -> Iterator[Release]:
    """Yield the location's next release and commit it if the block exits without an error.

    The location defaults to a new temporary path in the cluster's shared folder.
    """
    release = current_release(
        spark, location or new_temp_path(spark, "output")
    ).successor()
    yield release
    release.commit()


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List folders from earlier or aborted runs that the current release does not reference.

    The package never deletes them. They are safe to remove once old releases have no readers.
    Do not expire folders by age alone: a release still references those of unchanged tables.
    """
    release = current_release(spark, location)
    referenced = {
        path.split("/")[0] for table in release.tables.values() for path in table.paths
    }
    run_matches = filter(
        None, map(_FOLDER_NAME.fullmatch, Folder(spark, location).names())
    )
    return [
        f"{release.location}/{match[0]}"
        for match in run_matches
        if match[0] not in referenced and int(match[1]) <= release.number
    ]


def _load_committed_release(
    spark: SparkSession, location: str, version: int
) -> Release:
    manifest = json.loads(
        Folder(spark, f"{location}/{_COMMITS_FOLDER}").read_text(f"{version:08d}.json")
    )
    tables = {name: StoredTable(**table) for name, table in manifest["tables"].items()}
    return Release(spark, location, version, tables, manifest["last_batches"])


def _serialize_schema(df: DataFrame) -> dict:
    return df.schema.toNullable().jsonValue()
