"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

from tests.llm.support import (
    documents,
    uses_python_udf,
    sample_rows,
    capture_stored_plans,
    text,
)
from tests.support import collect_sorted_rows
from tractlens.llm import jobs
from tractlens.llm.pattern_bootstrap import bootstrap_labels
from tractlens.llm.personal_data import find_personal_data
from tractlens.sources.workspace import create_literal_table


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_seeds(content: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, content or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(df) -> dict:
    return {row.doc_id: [tuple(span) for span in row.spans] for row in df.collect()}


def test_sample_report_contains_only_seed_spans(spark, sample_dir):
    expected = []
    for row in sample_rows(sample_dir, "documents"):
        spans = plain_seeds(row["text"])
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(spans_str.encode()).hexdigest(),
                spans_str,
            )
        )
    report = jobs.personal_data_spans(spark, sample_dir)
    assert collect_sorted_rows(report) == sorted(expected)
    assert not uses_python_udf(report)


def test_seed_spans_match_reference_regexes_on_fuzzed_text(spark):
    parts = [
        *[
            "a@b.c",
            "@x.y",
            "_",
            "%",
            ".",
            "-",
            " ",
            "+1",
            "(",
            ")",
            "255",
            "256",
            "0007",
        ],
        *["1.2.3.4", "4111 1111 1111 1111", "555", "123456", "é", "😀", "\n", "z"],
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    spans_by_id = collect_spans_by_id(
        find_personal_data(documents(spark, enumerate(texts)))
    )
    for doc_id, seeds in enumerate(map(plain_seeds, texts)):
        assert [span for span in spans_by_id[doc_id] if span[0] in PII_RULES] == seeds
        for _, start, end in set(spans_by_id[doc_id]) - set(seeds):
            assert not any(start < seed[2] and seed[1] < end for seed in seeds)


def test_patterns_find_unseen_identifiers_in_two_generations(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    local_numbers = [f"555-01{i:02d}" for i in range(12)]
    lines = [f"call me on +1 202 555 01{i:02d}" for i in range(40)]
    lines += [f"call me on {number}" for number in local_numbers]
    lines += [f"pager {number}" for number in [*local_numbers, "777/12345"]]
    lines += ["dial 555-0100", "invoice 2024-0117", "call me on Monday"]
    # A high-frequency word must not become a pattern, no matter how many seeds follow it.
    lines += [f"the user{i}@example.org" for i in range(9)] + [
        "the build_77",
        "the end " * 200,
    ]
    texts = [f"{text(i, 3)} {line} {text(1000 + i, 3)}" for i, line in enumerate(lines)]

    spans_by_id = collect_spans_by_id(
        find_personal_data(documents(spark, enumerate(texts)))
    )
    learned = {
        lines[doc_id]: (kind, texts[doc_id][start:end])
        for doc_id, spans in spans_by_id.items()
        for kind, start, end in spans
        if kind not in PII_RULES
    }
    assert learned == {
        line: ("learned_phone", line.split()[-1]) for line in lines[40:66]
    }


def test_detects_identifiers_many_hops_from_seeds(spark):
    groups = [[f"user{i}@example.org" for i in range(1024)]]
    for size in (512, 256, 128, 64, 32, 16, 1):
        groups.append([f"handle_{size}_{i}" for i in range(size)])
    # Adjacent groups share a preceding context word, so each generation labels one more group.
    texts = [
        f"{text(i, 1)} {name}" for i in range(7) for name in groups[i] + groups[i + 1]
    ]
    spans_by_id = collect_spans_by_id(
        find_personal_data(documents(spark, enumerate(texts)))
    )
    for doc_id, line in enumerate(texts):
        kind = "email" if "@" in line else "learned_email"
        assert spans_by_id[doc_id] == [(kind, line.index(" ") + 1, len(line))]


def test_bootstrap_rejects_pattern_with_mixed_labels(spark):
    seeds = [(f"{kind}{i}", kind) for kind in "ab" for i in range(9)]
    edges = [("mixed", instance) for instance, _ in seeds] + [("mixed", "x")]
    edges += [("pure", instance) for instance, _ in seeds[:9]] + [("pure", "y")]
    labels = bootstrap_labels(
        create_literal_table(spark, edges, "pattern string, instance string"),
        create_literal_table(spark, seeds, "instance string, kind string"),
        min_support=3,
        min_confidence=0.65,
    )
    assert collect_sorted_rows(labels.filter("generation > 0")) == [
        ("y", "a", round(9 / 10.1, 9), 1, "pure")
    ]


def reference_bootstrap(edges: set[tuple], seeds: dict) -> list[tuple]:
    instances, labels = defaultdict(set), {
        name: (kind, 1.0, 0) for name, kind in seeds.items()
    }
    for pattern, instance in edges:
        instances[pattern].add(instance)
    for generation in range(1, len(edges)):
        candidates = defaultdict(list)
        for matched in instances.values():
            known_labels, unlabelled = [
                labels[name] for name in matched & labels.keys()
            ], matched - labels.keys()
            for kind in {label[0] for label in known_labels}:
                votes = [label[1] for label in known_labels if label[0] == kind]
                confidence = round(
                    sum(votes) / (len(known_labels) + len(unlabelled) / 10 + 1), 9
                )
                for name in unlabelled if len(votes) >= 3 and confidence >= 0.5 else ():
                    candidates[name].append((confidence, kind))
        labels |= {
            name: (*max(scored_kinds)[::-1], generation)
            for name, scored_kinds in candidates.items()
        }
    return sorted((name, *label) for name, label in labels.items())


def test_bootstrap_matches_reference_on_random_graph(spark):
    rng = random.Random(3)
    edges = {(i, 3 * i + rng.randrange(25)) for i in range(60) for _ in range(18)}
    seeds = dict.fromkeys(range(30), "a") | dict.fromkeys(range(120, 150), "b")
    labels = bootstrap_labels(
        create_literal_table(spark, edges, "pattern int, instance int"),
        create_literal_table(spark, seeds.items(), "instance int, kind string"),
        min_support=3,
        min_confidence=0.5,
    )
    expected = reference_bootstrap(edges, seeds)
    assert max(row[3] for row in expected) > 1
    assert collect_sorted_rows(labels.drop("pattern")) == expected


def test_handles_short_identifiers_and_distant_context(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = ["ring me 911", "try 911", f"ring me {'.' * 500} 555-0100", "ring me 7"]
    lines += [f"ring me +1 202 555 01{i:02d}" for i in range(40)]
    lines += [f"{text(i, 2)} 7" for i in range(30)]
    plans = capture_stored_plans(monkeypatch)
    spans_by_id = collect_spans_by_id(
        find_personal_data(documents(spark, enumerate(lines)))
    )
    learned_doc_ids = [
        doc_id
        for doc_id, spans in spans_by_id.items()
        for kind, *_ in spans
        if kind == "learned_phone"
    ]
    assert sorted(learned_doc_ids) == [0, 1, 2, 3]
    (count_plan,) = (plan for plan in plans if "posexplode(words" in plan)
    assert count_plan.count("LeftSemi, BuildRight") == 2


def test_handles_edge_case_rows(spark):
    pathological_text = (
        "7" * 300_000
        + " "
        + "a" * 300_000
        + " "
        + "1 " * 100_000
        + "x"
        + ".y" * 100_000
    )
    repeated_ips = "10.0.0.1, " * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (4, pathological_text),
        (5, repeated_ips),
    ]
    span_counts = find_personal_data(documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert collect_sorted_rows(span_counts) == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (5, 30_000),
        (None, 1),
    ]
    assert find_personal_data(documents(spark, [])).count() == 0
