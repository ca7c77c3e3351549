"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tractlens.llm import runtime
from tractlens.llm.tokenization import get_tokenizer_path
from tractlens.sources.workspace import create_literal_table

# Column names that the operators use internally.
CLASHING_NAMES = (
    "_metadata _salt block content digest features id key kept label leaf locator node position "
    "rank rejected root row score segment size text_key tiebreak tokens tree"
).split()


def prose(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words that are very unlikely to recur with a different seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(prose(seed, num_words))


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: F.lit("theirs") for name in CLASHING_NAMES}
    return (
        create_literal_table(spark, rows, schema)
        .withColumns(extra_columns)
        .repartition(3)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def pages(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "page_id bigint, url string, html string")


def sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_stored_plans(monkeypatch) -> list[str]:
    """Return a list that collects each intermediate table's physical plan as it is materialized."""
    plans = []
    original_materialize = runtime.materialize

    def materialize_spy(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(runtime, "materialize", materialize_spy)
    return plans


def uses_python_udf(df: DataFrame) -> bool:
    plan = get_physical_plan(df)
    return any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
