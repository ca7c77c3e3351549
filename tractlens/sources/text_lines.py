"""Read a delivery folder into a DataFrame of numbered lines, with at least one row per file.

Files are read with Spark's text source. A first pass materializes only a summary of each split,
whose line counts provide the offsets for numbering lines on later reads.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.operators.joins import lookup_join
from tractlens.sources.file_probes import FILE_COLUMNS, probe_files
from tractlens.sources.workspace import create_literal_table, materialize

SPLIT_BYTES = 64 * 1024**2

# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_NUMBER_MASK = 2**33 - 1


def read_numbered_lines(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all files as ``file_name``, one-based ``line_no``, ``line_text`` and ``problem``.

    File names are relative to the folder. Files ending in ``.csv``, ``.csv.gz`` or ``.csv.bz2``
    (case-insensitive) are read. Unsupported files, empty files and corrupt archives each produce
    a single blank placeholder line, with the reason in ``problem``.
    """
    files = probe_files(spark, folder)
    lines = _read_splits(
        spark, [file.path for file in files if not file.problem], split_bytes
    )
    line_counts = lines.groupBy("uri", "start").agg(
        F.count("*").alias("count"),
        F.expr(
            "get(collect_list(if(start + row_no = 0, line_text, NULL)), 0) AS first_line"
        ),
    )
    line_counts = line_counts.withColumn(
        "path", F.expr("url_decode(replace(uri, '+', '%2B'))")
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("path").orderBy("start"))
    splits = materialize(
        create_literal_table(spark, files, FILE_COLUMNS)
        .join(line_counts, "path", "left")
        .withColumn("first_no", cumulative_count - F.col("count") + 1)
    )

    # First lines come from the split summaries, so header-only queries do not rescan the files.
    first_lines = splits.filter("coalesce(start, 0) = 0").selectExpr(
        "file_name",
        "1L AS line_no",
        "coalesce(first_line, '') AS line_text",
        "coalesce(problem, if(first_line IS NULL, 'no content', NULL)) AS problem",
    )
    offsets = splits.select("uri", "start", "file_name", "first_no")
    numbered_lines = lookup_join(
        lines, offsets, ["uri", "start"], "inner", counts=splits
    ).selectExpr("file_name", "first_no + row_no AS line_no", "line_text")
    return first_lines.unionByName(
        numbered_lines.filter("line_no > 1"), allowMissingColumns=True
    )


def _read_splits(
    spark: SparkSession, paths: Sequence[str], split_bytes: int
) -> DataFrame:
    """Read each line with its file ``uri``, split ``start`` offset and ``row_no`` in the split.

    Spark normally sizes splits by the number of cores currently available, so two passes could
    split a file differently. A dedicated session pins the split size and assigns each split its
    own partition.
    """
    reader_session = spark.newSession()
    defaults = reader_session.conf.getAll
    overrides = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 2**31 - 1,
    }
    for key, value in (spark.conf.getAll | overrides).items() - defaults.items():
        reader_session.conf.set(key, value)
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return reader_session.read.text(escaped_paths).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS start",
        f"monotonically_increasing_id() & {_ROW_NUMBER_MASK} AS row_no",
        "make_valid_utf8(value) AS line_text",
    )
