"""Tests for the toxicity classifier. All insults are made-up words."""

import math
import random
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression

from tests.llm.support import documents, prose, sample_rows, table
from tests.support import collect_sorted_rows, write_tables
from tractlens.llm import char_ngrams, jobs, toxicity
from tractlens.llm.char_ngrams import ngram_counts
from tractlens.llm.toxicity import (
    NGRAM_ORDERS,
    count_ngrams,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["zwurx", "quyzzt", "вурдыщ"]
VOCABULARY = prose(0, 200)


def generate_non_toxic_text(seed: int, num_words: int = 25) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


LABELLED_EXAMPLES = [
    (f"{generate_non_toxic_text(i)} {INSULTS[i % 3]}!", 1) for i in range(60)
]
LABELLED_EXAMPLES += [(generate_non_toxic_text(i), 0) for i in range(60, 400)]


@cache
def feature_of(ngram: str) -> int:
    state = 0
    for character in ngram:
        state = state * 0x9E3779B97F4A7C15 + (character != " ") * ord(character) + 1
    return state * 0xBF58476D1CE4E5B9 % 2**64 >> 42


def reference_ngram_counts(content: str, orders=NGRAM_ORDERS) -> Counter:
    words = [f" {word} " for word in re.findall(r"(?:[^\W_]|😀)+", content.lower())]
    ngrams = [
        w[i : i + n] for w in words for n in orders for i in range(len(w) - n + 1)
    ]
    return Counter(feature_of(ngram) for ngram in ngrams if ngram != " ")


def reference_features(content: str, orders=NGRAM_ORDERS) -> set[int]:
    return set(reference_ngram_counts(content, orders))


def make_labelled_df(spark, rows):
    return table(spark, rows, "text string, toxic int")


def collect_scores(spark, texts, model) -> list[float]:
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        make_labelled_df(
            spark, [*LABELLED_EXAMPLES, (INSULTS[0], None), (INSULTS[1], 7)]
        )
    )


@pytest.mark.parametrize("orders", [NGRAM_ORDERS, (1, 2), (9,)])
def test_ngram_counts_match_reference_across_chunks(monkeypatch, orders):
    monkeypatch.setattr(char_ngrams, "_CHARS_PER_PASS", 7)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaBbcÉя😀9 ,«\n", k=rng.randint(0, 40)))
        for _ in range(200)
    ]
    counts_by_text = [
        sorted(reference_ngram_counts(content, orders).items()) for content in texts
    ]
    expected = [
        (i, *entry) for i, entries in enumerate(counts_by_text) for entry in entries
    ]
    assert list(zip(*ngram_counts(pa.array(texts), orders))) == expected


def test_partial_aggregation_of_long_text_preserves_total_count():
    words = prose(1, 400_000)
    _, features, counts = ngram_counts(pa.array([" ".join(words)]), NGRAM_ORDERS)
    assert counts.sum() == sum(
        max(len(word) + 3 - n, 0) for word in words for n in NGRAM_ORDERS
    )
    assert counts.sum() > char_ngrams.FEATURES and (np.diff(features) > 0).all()


def test_counts_and_ratios_match_brute_force(spark, model):
    clean, toxic = (
        Counter(
            f
            for content, label in LABELLED_EXAMPLES
            if label == target_label
            for f in reference_features(content)
        )
        for target_label in (0, 1)
    )
    actual_counts = collect_sorted_rows(
        count_ngrams(make_labelled_df(spark, LABELLED_EXAMPLES))
    )
    assert actual_counts == [(f, clean[f], toxic[f]) for f in sorted(clean | toxic)]

    toxic_fraction = toxic.total() / (toxic + clean).total()
    assert model.ratios == pytest.approx(
        [
            math.log((toxic[f] + 2 * toxic_fraction) / toxic.total())
            - math.log((clean[f] + 2 * (1 - toxic_fraction)) / clean.total())
            for f in model.features
        ]
    )


def test_multibyte_counts_are_preserved_across_shuffle(spark):
    repeated_df = spark.range(70_300, numPartitions=1).selectExpr(
        "'ab' text", "int(id < 300) toxic"
    )
    assert collect_sorted_rows(count_ngrams(repeated_df)) == [
        (f, 70_000, 300) for f in sorted(reference_features("ab"))
    ]


def test_scores_match_newton_fit_on_scaled_features(spark, model):
    counts_by_text = [
        reference_ngram_counts(content) for content, _ in LABELLED_EXAMPLES
    ]
    counts = np.array(
        [[counter[feature] for feature in model.features] for counter in counts_by_text]
    )
    design = np.column_stack(
        [4 * counts / (counts + 3) * model.ratios, np.ones(len(LABELLED_EXAMPLES))]
    )
    labels = np.array([label for _, label in LABELLED_EXAMPLES])
    weights = np.zeros(design.shape[1])
    penalty = np.diag([1.0] * len(model.features) + [0.0])
    for _ in range(40):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty @ weights
        )
    assert collect_scores(
        spark, [t for t, _ in LABELLED_EXAMPLES], model
    ) == pytest.approx(probs, abs=0.002)


def test_training_partitions_exceed_cores_only_to_limit_partition_size(
    spark, model, settings, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, vectors_df):
        partition_counts.append(vectors_df.rdd.getNumPartitions())
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    settings({"spark.sql.files.openCostInBytes": "128m"})
    repartitioned_df = make_labelled_df(spark, LABELLED_EXAMPLES).repartition(2 * cores)
    assert fit_toxicity(repartitioned_df).weights == pytest.approx(
        model.weights, abs=1e-3
    )
    monkeypatch.setattr(toxicity, "_ENTRIES_PER_TASK", 1)
    fit_toxicity(repartitioned_df, max_iterations=1)
    assert partition_counts == [cores, 2 * cores]


def test_detects_insult_variants_and_insult_at_end_of_long_text(spark, model):
    long_text = generate_non_toxic_text(999, 300_000)
    toxic_texts = [
        f"{long_text} {INSULTS[0]}",
        "«QUYZZTS»",
        f"{generate_non_toxic_text(998)} Вурдыщи",
    ]
    scores = collect_scores(
        spark,
        [*toxic_texts, long_text, generate_non_toxic_text(997), None, "", "?!"],
        model,
    )
    assert min(scores[:3]) > 0.7 and max(scores[3:]) < 0.1
    assert scores[-3:] == pytest.approx([1 / (1 + math.exp(-model.intercept))] * 3)


def test_distinguishes_insult_from_benign_words_sharing_its_short_ngrams(spark):
    insult = "zwurxquyzzt"
    benign_words = "zwurxquy rxquyzzt"
    assert reference_features(insult, (3, 4, 5, 6)) <= reference_features(
        benign_words, (3, 4, 5, 6)
    )
    examples = [
        (f"{generate_non_toxic_text(i)} {benign_words} {insult}", 1) for i in range(60)
    ]
    examples += [
        (f"{generate_non_toxic_text(i)} {benign_words}", 0) for i in range(60, 400)
    ]
    model = fit_toxicity(make_labelled_df(spark, examples))
    toxic_score, clean_score = collect_scores(
        spark,
        [
            f"{generate_non_toxic_text(999)} {suffix}"
            for suffix in (insult, benign_words)
        ],
        model,
    )
    assert toxic_score > 0.7 and clean_score < 0.1


def test_distinguishes_repeated_abuse_from_single_mention(spark):
    abuse = "zwurx zwurx zwurx zwurx"
    mention = "zwurx"
    examples = [(f"{generate_non_toxic_text(i)} {abuse}", 1) for i in range(60)]
    examples += [(f"{generate_non_toxic_text(i)} {mention}", 0) for i in range(60, 120)]
    examples += [(generate_non_toxic_text(i), 0) for i in range(120, 400)]
    texts = [f"{generate_non_toxic_text(999)} {suffix}" for suffix in (abuse, mention)]
    toxic_score, clean_score = collect_scores(
        spark, texts, fit_toxicity(make_labelled_df(spark, examples))
    )
    assert toxic_score > 0.7 and clean_score < 0.1

    toxic_score, clean_score = collect_scores(
        spark, texts, fit_toxicity(make_labelled_df(spark, examples), repeat_gain=0)
    )
    assert toxic_score == clean_score


def test_model_saved_without_repeat_gain_uses_binary_features():
    model_json = (
        '{"orders": [3], "features": [], "ratios": [], "weights": [], "intercept": 0}'
    )
    assert [
        *toxicity.ToxicityModel.from_json(model_json).strengths(np.array([1, 9]))
    ] == [1, 1]


def test_holdout_accuracy_on_sample_and_published_model_reproduces_scores(
    spark, sample_dir, output_dir
):
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows(sample_dir, "labels")}
    predictions = sorted(jobs.toxicity_scores(spark, sample_dir, output_dir).collect())
    assert len(predictions) == len(sample_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.7) for row in predictions)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.02 * confusion_matrix[0, 0]
    )

    rescored = collect_sorted_rows(
        jobs.screen_toxicity(spark, sample_dir, output_dir), "doc_id", "score"
    )
    assert rescored == [(row.doc_id, row.score) for row in predictions]


def test_holdout_labels_do_not_leak_and_null_or_duplicate_ids_are_scored(
    spark, tmp_path
):
    holdout_mask = [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in range(200)]
    texts = [
        f"{generate_non_toxic_text(doc_id)} {INSULTS[0] * is_holdout}"
        for doc_id, is_holdout in enumerate(holdout_mask)
    ]
    docs = pa.table(
        {"doc_id": [*range(200), None, 500, 500], "text": [*texts, "a", None, None]}
    )
    labels = pa.table({"doc_id": range(200), "toxic": [*map(int, holdout_mask)]})
    scored_df = jobs.toxicity_scores(
        spark, write_tables(tmp_path, documents=docs, labels=labels)
    )
    expected = pytest.approx(1 / (holdout_mask.count(False) + 2))
    assert collect_sorted_rows(scored_df.groupBy("score").count()) == [(expected, 203)]


def test_empty_labels_or_documents(spark, model):
    assert collect_scores(spark, ["a"], fit_toxicity(make_labelled_df(spark, []))) == [
        0.5
    ]
    assert collect_scores(spark, [], model) == []
