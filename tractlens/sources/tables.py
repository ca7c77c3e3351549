"""Resolve input tables by name.

A folder can provide a table as ``<name>.parquet``, as ``<name>.csv`` (each a file or a folder of
files), or through its current release, so one job's output can be the next job's input.
"""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractlens.concurrency import run_concurrently
from tractlens.domain import DELINQUENCY_TYPES
from tractlens.errors import SourceError
from tractlens.operators.coercion import enforce_schema
from tractlens.operators.sizing import repartition_small_input
from tractlens.schemas import (
    INPUT_SCHEMAS,
    REGION_LABELS,
    WAREHOUSE_NAMES,
    build_schema,
)
from tractlens.sources.csv_files import read_csv_text
from tractlens.sources.filesystem import Folder
from tractlens.sources.releases import current_release
from tractlens.sources.text_lines import read_numbered_lines

# One folder, or several that are searched in order.
DataDir = str | os.PathLike | Sequence[str]

_SUFFIXES = (".parquet", ".csv")

# Maps headers in the public delinquency downloads to the column names used by the jobs.
_DOWNLOAD_HEADERS = {
    "RegionType": "region_type",
    "State": "state_abbr",
    "Name": "region_name",
    "FIPSCode": "fips_code",
}
_DOWNLOAD_MONTH = re.compile(r"\A([0-9]{4})-([0-9]{1,2})\Z")


@dataclass(frozen=True)
class TableSource:
    """The resolved location of a table."""

    folder: str
    name: str
    suffix: str | None

    @property
    def is_published(self) -> bool:
        """Whether the table comes from the folder's release rather than a standalone file."""
        return self.suffix is None


class Tables:
    """A catalog of a job's input tables: ``Tables(spark, data_dir)["loan_records"]``.

    Each folder's release is resolved once and cached, so a job always reads a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self.spark = spark
        folders = [data_dir] if isinstance(data_dir, str | os.PathLike) else data_dir
        self.folders = [os.fspath(folder).rstrip("/") for folder in folders]
        self._opened: dict[str, DataFrame] = {}
        self._release_of = cache(partial(current_release, spark))

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table with its declared schema enforced."""
        if name not in self._opened:
            self._opened[name] = self.read(name, INPUT_SCHEMAS[name])
        return self._opened[name]

    def open_all(self, names: Sequence[str]) -> list[DataFrame]:
        """Load multiple tables, reading their schemas concurrently."""
        return self.side_by_side(*(partial(self.__getitem__, name) for name in names))

    def side_by_side(self, *loaders: Callable[[], object]) -> list:
        """Run table loaders concurrently, all pinned to the same release of each folder."""
        for folder in self.folders:
            self._release_of(folder)
        return run_concurrently(self.spark, *loaders)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, selecting the columns in ``schema`` by name and casting to its types."""
        return enforce_schema(self.as_stored(name), schema, source=name)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table without enforcing a schema. Standalone CSV columns are read as strings."""
        source = self.locate(name)
        if source.is_published:
            return self._release_of(source.folder).read(source.name)
        path = f"{source.folder}/{source.name}{source.suffix}"
        if source.suffix == ".csv":
            return read_csv_text(self.spark, path)
        return self.spark.read.parquet(path)

    def parquet_pattern(self, name: str) -> str:
        """Return a glob pattern for the files of a standalone or published Parquet table."""
        source = self.locate(name)
        paths = [f"{name}{source.suffix}"]
        file_format = source.suffix
        if source.is_published:
            table = self._release_of(source.folder).tables[source.name]
            paths = table.paths
            file_format = f".{table.file_format}"
        if file_format != ".parquet":
            raise SourceError(f"{name} in {source.folder} is not stored as Parquet.")
        return f"{source.folder}/" + (
            paths[0] if len(paths) == 1 else f"{{{','.join(paths)}}}"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a file stream with its declared schema.

        Files that have already landed must contain all the declared columns.
        """
        source = self.locate(name)
        if source.suffix != ".parquet":
            raise SourceError(
                f"To be read as a stream, {name} must be stored as {name}.parquet."
            )
        path = f"{source.folder}/{name}.parquet"
        landing_dir = Folder(self.spark, path)
        if not landing_dir.is_empty():
            enforce_schema(
                self.spark.read.parquet(path), INPUT_SCHEMAS[name], source=name
            )
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Spark can only stream a single file if its path is a glob pattern.
        return reader.parquet(
            f"{source.folder}/{{{name}.parquet}}" if landing_dir.is_file() else path
        )

    def landed(self, name: str) -> DataFrame:
        """Batch-read the rows that have landed in a :meth:`stream` source so far, if any."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self.parquet_pattern(name)
        )

    def delivered_lines(self, csv_folder: str | None = None) -> DataFrame:
        """Read lines from the files in ``csv_folder`` if given, otherwise from ``loan_file_lines``.

        ``problem`` is null except on the single placeholder row for each skipped file.
        """
        if csv_folder:
            return read_numbered_lines(self.spark, csv_folder)
        return repartition_small_input(self["loan_file_lines"]).selectExpr(
            "*", "string(NULL) AS problem"
        )

    def metro_list(self) -> DataFrame:
        """Read codes and names from ``metro_list``, falling back to ``wh_metros`` (IDs optional)."""
        name = "metro_list" if self.has("metro_list") else "wh_metros"
        return self.read(name, build_schema("cbsa_metro_code", "cbsa_metro_name"))

    def loan_dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Return the borrower, tract, county and metro dimension tables used for loan lookups."""
        return (
            self["wh_borrowers"],
            self["wh_tracts"],
            self["wh_counties"],
            self["wh_metros"],
        )

    def wide_delinquency(self) -> dict[str, DataFrame]:
        """Return the wide-format delinquency tables keyed by delinquency type."""
        return {kind: self._wide(f"delinquency_{kind}") for kind in DELINQUENCY_TYPES}

    def has(self, name: str) -> bool:
        """Return whether the table exists in any of the folders."""
        return any(self._find(folder, name) for folder in self.folders)

    def names(self) -> set[str]:
        """Return the names of all tables in the folders."""
        entries = (
            entry
            for folder in self.folders
            for entry in Folder(self.spark, folder).names()
        )
        standalone = {
            entry.rpartition(".")[0] for entry in entries if entry.endswith(_SUFFIXES)
        }
        return standalone.union(
            *(self._release_of(folder).tables for folder in self.folders)
        )

    def locate(self, name: str) -> TableSource:
        """Resolve a table to the first folder that contains it."""
        for folder in self.folders:
            if source := self._find(folder, name):
                return source
        raise SourceError(f"There is no table {name} in {', '.join(self.folders)}.")

    def first_with_all(self, names: Sequence[str]) -> str:
        """Return the first folder containing all the tables, so they come from the same delivery.

        Falls back to the next folder only if a table is missing. An unreadable table fails the job.
        """
        for folder in self.folders:
            if all(self._find(folder, name) for name in names):
                return folder
        raise SourceError(
            f"None of {', '.join(self.folders)} has all of {', '.join(names)}."
        )

    def _find(self, folder: str, name: str) -> TableSource | None:
        directory = Folder(self.spark, folder)
        for suffix in _SUFFIXES:
            if directory.has(name + suffix):
                return TableSource(folder, name, suffix)
        published = self._release_of(folder).tables
        for candidate in (name, WAREHOUSE_NAMES.get(name)):
            if candidate in published:
                return TableSource(folder, candidate, None)
        return None

    def _wide(self, name: str) -> DataFrame:
        df = self.as_stored(name)
        headers = [
            _DOWNLOAD_HEADERS.get(header) or _DOWNLOAD_MONTH.sub(r"m_\1_\2", header)
            for header in df.columns
        ]
        missing = [
            column for column in (*REGION_LABELS, "fips_code") if column not in headers
        ]
        if missing:
            raise SourceError(f"{name} lacks the columns {', '.join(missing)}.")
        return df if headers == df.columns else df.toDF(*headers)
