"""Column expressions shared by all corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with empty strings, keeping its name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def sha256_of(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def text_key(column: str = "text") -> Column:
    """Return a 16-byte content hash, used to process duplicate texts only once.

    Unlike an id, the key is never null and is never shared by rows with different text.
    """
    return F.substring(sha256_of(text_or_empty(column)), 1, 16).alias("text_key")
