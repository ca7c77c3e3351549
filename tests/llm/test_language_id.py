import random
import zlib

import pyarrow as pa
import pytest
import zstandard

from tests.llm.support import documents, prose, sample_rows, table
from tests.support import collect_sorted_rows, write_tables
from tractlens.errors import FitError
from tractlens.llm import jobs
from tractlens.llm.language_id import build_dictionaries, identify_languages

# Three synthetic languages, two of which share an alphabet.
VOCABULARIES = {
    "aa": prose(1, 300),
    "bb": prose(2, 300),
    "cc": prose(3, 300, "абвгдежзик"),
}


def generate_text(language: str, seed: int, num_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[language], k=num_words))


def make_labelled_df(spark, rows):
    return table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (lang, generate_text(lang, seed)) for lang in VOCABULARIES for seed in range(30)
    ]
    return build_dictionaries(
        make_labelled_df(spark, [*rows, (None, "x"), ("dd", None), ("ee", "12")])
    )


def collect_predictions(spark, texts, dictionaries) -> list[tuple]:
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), dictionaries
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df, "doc_id", "lang_pred", "rejected", "score"
        )
    ]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in sample_rows(sample_dir, "documents")
    }
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
    assert sum(row.rejected for row in predictions) < 0.01 * len(labels) and len(
        predictions
    ) == len(labels)


def test_held_out_labels_are_excluded_from_training(spark):
    held_out_ids = [
        doc_id for doc_id in range(40) if zlib.crc32(b"%d" % doc_id) % 4 == 2
    ]
    labels = {doc_id: "bb" if doc_id in held_out_ids else "aa" for doc_id in range(40)}
    rows = [
        (doc_id, lang, generate_text(lang, doc_id)) for doc_id, lang in labels.items()
    ]
    predictions_df = jobs.with_language_predictions(
        table(spark, rows, "doc_id bigint, lang string, text string")
    )
    assert collect_sorted_rows(predictions_df.select("lang_pred").distinct()) == [
        ("aa",)
    ]


def test_predictions_match_brute_force_dictionary_compression(spark, dictionaries):
    def get_compressed_size(content: str, language: str) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionaries[language], zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(zstandard.ZstdCompressor(19, zstd_dict).compress(content.encode()))

    lang_pairs = [
        (primary, secondary) for primary in VOCABULARIES for secondary in VOCABULARIES
    ] * 5
    texts = [
        f"{generate_text(a, i, 80)} {generate_text(b, i, 15)}"
        for i, (a, b) in enumerate(lang_pairs)
    ]
    expected = [
        min((get_compressed_size(text, lang), lang) for lang in dictionaries)[1]
        for text in texts
    ]
    assert [
        row[0] for row in collect_predictions(spark, texts, dictionaries)
    ] == expected


def test_preserves_rows_with_null_and_duplicate_ids(spark, tmp_path):
    langs = ["aa", "bb", "bb", "cc"]
    docs = {
        "doc_id": [None, 1, 1, 1],
        "lang": langs,
        "text": [generate_text(lang, 0) for lang in langs],
    }
    predictions_df = jobs.document_languages(
        spark, write_tables(tmp_path, documents=pa.table(docs))
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "held_out", "lang_pred") == [
        (1, False, "bb"),
        (1, False, "bb"),
        (1, False, "cc"),
        (None, False, "aa"),
    ]


def test_prediction_uses_full_text(spark, dictionaries):
    assert list(dictionaries) == list(VOCABULARIES)
    long_text = f"{generate_text('aa', 0, 5000)} {generate_text('bb', 0, 60_000)}"
    texts = [long_text, generate_text("cc", 99).upper(), generate_text("bb", 99, 2)]
    predictions = collect_predictions(spark, texts, dictionaries)
    assert [row[:2] for row in predictions] == [
        ("bb", False),
        ("cc", False),
        ("bb", False),
    ]
    assert all(0 < score <= 1 for *_, score in predictions)


def test_rejects_low_margin_predictions_and_texts_without_letters(spark, dictionaries):
    predictions = collect_predictions(
        spark, ["未知的语言", None, "", "12 ½ — €"], dictionaries
    )
    assert predictions == [("aa", True, 0.0), *[("und", True, 0.0)] * 3]


def test_handles_one_or_zero_languages(spark, dictionaries):
    texts = [generate_text("bb", 99), "未知的语言"]
    single_lang_predictions = collect_predictions(
        spark, texts, {"bb": dictionaries["bb"]}
    )
    assert [row[:2] for row in single_lang_predictions] == [("bb", False), ("bb", True)]
    assert build_dictionaries(make_labelled_df(spark, [])) == {}
    assert collect_predictions(spark, texts, {}) == [("und", True, 0.0)] * 2
    assert collect_predictions(spark, [], dictionaries) == []


def test_dictionaries_respect_limits_and_ignore_duplicates(spark):
    rows = [
        ("aa", "often rare"),
        ("aa", "often"),
        *[("aa", "copied")] * 50,
        ("bb", "b" * 99),
    ]
    actual = build_dictionaries(make_labelled_df(spark, rows), dictionary_bytes=6)
    assert actual == {"aa": b"often ", "bb": b"bbbbb "}
    assert build_dictionaries(make_labelled_df(spark, [("aa", "Tiny")])) == {
        "aa": b"tiny "
    }
    with pytest.raises(FitError):
        build_dictionaries(make_labelled_df(spark, rows), max_languages=1)
