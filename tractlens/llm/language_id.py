"""Compression-based language identification.

Each language has a raw-content zstandard dictionary made of its most frequent words. A text is
compressed with every dictionary and assigned the language that gives the smallest output.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractlens.errors import FitError
from tractlens.llm.runtime import ColumnBatch, map_batches, split_batches_by_size
from tractlens.llm.texts import text_or_empty

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_SLICE_BYTES = 4 * 1024**2

# Compress text in windows of this size. Compressed whole, a long text would mostly back-reference
# itself instead of the dictionary, shrinking the differences between languages.
_WINDOW_BYTES = 1024

# The compressor leaves a block uncompressed unless it saves enough bytes, so short texts would tie.
# This padding guarantees the saving, and its overhead is subtracted afterwards.
_WINDOW_PADDING = bytes(128)

# Non-letter ASCII characters separate words. Defined as both a regex and a byte translation table.
_SEPARATOR_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def build_dictionaries(
    labelled_docs: DataFrame,
    dictionary_bytes: int = 64_000,
    sample_docs: int = 2000,
    max_languages: int = 1000,
) -> dict[str, bytes]:
    """Build a compression dictionary for each non-null ``lang`` from its documents' ``text``.

    Samples up to ``sample_docs`` distinct texts per language by hash. Words are ranked by document
    frequency, with the most frequent placed last, where back-references are cheapest. Texts without
    letters are ignored, and empty input returns no dictionaries.

    Raises ``FitError`` above ``max_languages`` labels, as dictionaries are collected and broadcast.
    """
    texts = labelled_docs.select(F.col("lang").cast("string"), text_or_empty())
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    counts = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise FitError(f"There are over {max_languages} different language labels.")
    if not counts:
        return {}

    # Oversample by hash first, so selecting the exact sample does not shuffle the whole corpus.
    languages, fractions = zip(
        *((lang, 2 * sample_docs / count) for lang, count in counts)
    )
    fraction = F.map_from_arrays(F.lit(list(languages)), F.lit(list(fractions)))[
        F.col("lang")
    ]
    by_hash = Window.partitionBy("lang").orderBy("draw")
    sample = texts.filter(F.col("draw") <= fraction).distinct()
    sample = sample.withColumn("no", F.row_number().over(by_hash)).filter(
        F.col("no") <= sample_docs
    )

    words = F.explode(
        F.array_distinct(F.split(F.lower("text"), _SEPARATOR_PATTERN))
    ).alias("word")
    by_frequency = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    word_bytes = F.octet_length("word") + 1
    top_words = (
        sample.select("lang", words)
        .groupBy("lang", "word")
        .count()
        .withColumn("before", F.sum(word_bytes).over(by_frequency) - word_bytes)
        .filter(F.col("before") < dictionary_bytes)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("before", "word")), asc=False).alias(
                "words"
            )
        )
    )
    content = F.concat(F.array_join("words.word", " "), F.lit(" ")).cast("binary")
    dictionaries = top_words.select(
        "lang", F.substring(content, -dictionary_bytes, dictionary_bytes)
    )
    return {lang: bytes(content) for lang, content in sorted(dictionaries.collect())}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on the full ``text``.

    The score is the margin: the fraction of bytes the best language saves over the runner-up, or
    over no dictionary if there is only one language. Rows below ``min_margin`` are marked rejected,
    but ``lang_pred`` still holds the best language. Ties go to the first language in sort order.

    Null texts and texts without letters are rejected as ``und`` with score 0, as are all texts when
    there are no dictionaries. All rows are kept; existing columns with these names are replaced.
    """
    prediction_schema = StructType.fromDDL(_PREDICTION_SCHEMA)
    input_docs = docs.drop(*prediction_schema.names)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    schema = StructType([*input_docs.schema, *prediction_schema])
    return map_batches(
        input_docs, partial(_classify_batches, broadcast_dicts, min_margin), schema
    )


class _DictionaryCompressor:
    """Measures the compressed size of a text using one dictionary."""

    def __init__(self, content: bytes):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            6,
            source_size=_WINDOW_BYTES,
            dict_size=len(content),
            min_match=4,
            write_content_size=0,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        self._encoder = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        self._overhead = len(self._encoder.compress(_WINDOW_PADDING))

    def size(self, windows: list[bytes]) -> int:
        """Return the total compressed size of the windows, excluding frame and padding overhead."""
        return sum(
            map(len, map(self._encoder.compress, windows))
        ) - self._overhead * len(windows)


def _classify_batches(
    dictionaries: Broadcast, min_margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    languages = np.array([*dictionaries.value, UNDETERMINED], object)
    contents = list(dictionaries.value.values())
    compressors = [
        _DictionaryCompressor(content)
        for content in contents + [b" "] * (2 - len(contents))
    ]
    for batch in split_batches_by_size(batches, "text", _SLICE_BYTES):
        texts = pc.utf8_lower(batch["text"].fill_null(""))
        text_windows = map(_split_into_windows, texts.cast(pa.binary()).to_pylist())
        sizes = np.array(
            [[c.size(windows) for c in compressors] for windows in text_windows]
        )

        best_index = sizes[:, : max(len(contents), 1)].argmin(axis=1)
        is_best = best_index[:, None] == np.arange(len(compressors))
        runner_up_size = sizes[~is_best].reshape(len(sizes), -1).min(axis=1)
        margin = np.clip(
            (runner_up_size - sizes[is_best]) / np.maximum(runner_up_size, 1), 0, 1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(contents)
        yield dict(zip(batch.column_names, batch.columns)) | {
            "lang_pred": languages[np.where(is_classifiable, best_index, -1)],
            "score": np.where(is_classifiable, margin, 0.0),
            "rejected": ~is_classifiable | (margin < min_margin),
        }


def _split_into_windows(text: bytes) -> list[bytes]:
    words = b" %b " % b" ".join(text.translate(_WORD_TRANSLATION_TABLE).split())
    return [
        words[i : i + _WINDOW_BYTES] + _WINDOW_PADDING
        for i in range(0, len(words), _WINDOW_BYTES)
    ]
