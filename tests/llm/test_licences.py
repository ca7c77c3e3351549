import hashlib
import random
import textwrap
from importlib import resources

import pyarrow as pa

from tests.llm.support import documents, sample_rows, text
from tests.support import collect_sorted_rows, write_tables
from tractlens.llm import jobs, licences
from tractlens.llm.licence_catalogue import (
    ALL_RIGHTS_RESERVED,
    load_bundled_licences,
    read_licence_folder,
)
from tractlens.llm.licences import scan_licences

KNOWN_LICENCES_DIR = resources.files("tractlens.llm") / "known_licences"
MIT, BSD = (
    (KNOWN_LICENCES_DIR / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause")
)


def collect_licence_matches(spark, texts, catalogue=None) -> list[tuple]:
    matches_df = scan_licences(documents(spark, enumerate(texts)), catalogue)
    return [(row.licence, row.notices) for row in sorted(matches_df.collect())]


def test_matching_ignores_formatting_but_not_wording(spark):
    # The copyright holders are fictional.
    commented = textwrap.indent(textwrap.fill(MIT.upper(), 40), " * ").replace(
        "\n", "\r\n"
    )
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & ")
    )
    renumbered = BSD.replace("1.", "(a)").replace("2.", "*").replace("3.", "iii.")
    cases = {
        f"MIT Licence\n\nCopyright (c) 2031 Some One\n\n{MIT}": "MIT",
        f"/* © Some One\r\n{commented}\r\n */": "MIT",
        respelled.replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT\nOWNERS"): "MIT",
        f"Copyright 1999, Nobody Ltd.\nAll rights reserved.\n\n{renumbered}": "BSD-3-Clause",
        MIT.replace("without restriction", "with restriction"): None,
        f"{MIT} Not for use on Tuesdays.": None,
    }
    assert [licence for licence, _ in collect_licence_matches(spark, cases)] == list(
        cases.values()
    )


def test_bundled_licences_match_regardless_of_line_wrapping(spark):
    cases = {}
    for file in KNOWN_LICENCES_DIR.iterdir():
        licence, content = (
            file.name.removesuffix(".txt").split("_")[0],
            file.read_text(),
        )
        for width in (31, 47, 60, 72, 100, 10**6):
            paragraphs = (
                textwrap.fill(" ".join(p.split()), width) for p in content.split("\n\n")
            )
            cases[textwrap.indent("\n\n".join(paragraphs), "# ")] = (licence, width)
            cases[textwrap.fill(" ".join(content.split()), width)] = (licence, width)
    actual = [licence for licence, _ in collect_licence_matches(spark, cases)]
    assert {
        case for case, detected in zip(cases.values(), actual) if detected != case[0]
    } == set()
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} < set(
        actual
    )


def test_matching_allows_filled_in_or_omitted_appendix(spark):
    apache, gpl = (
        (KNOWN_LICENCES_DIR / f"{name}.txt").read_text()
        for name in ("Apache-2.0", "GPL-2.0")
    )
    # The copyright holder and address are fictional.
    cases = {
        apache.replace(
            "[yyyy] [name of copyright owner]", "2031 Some One"
        ): "Apache-2.0",
        apache.partition("APPENDIX")[0]: "Apache-2.0",
        gpl.replace("51 Franklin Street", "1 Other Road", 1): "GPL-2.0",
        gpl.replace("Version 2,", "Version 4,"): None,
    }
    assert [licence for licence, _ in collect_licence_matches(spark, cases)] == list(
        cases.values()
    )


def test_digests_match_reference_normaliser(spark):
    def reference_digest(content: str) -> bytes:
        lines = [line for line in content.lower().splitlines() if "2031" not in line]
        words = [
            w for line in lines for w in line.split() if w not in ("1.", "(a)", "iv)")
        ]
        normalised = [
            {"&": "and", "licence": "license", "whilst": "while"}.get(w, w)
            for w in words
        ]
        return hashlib.sha256(
            "".join(filter(str.isalnum, "".join(normalised))).encode()
        ).digest()

    parts = "Licence LICENSE & and whilst “quoted” É-mail 2.0 1. (a) iv) * // recent re; __".split()
    parts += [
        "\n",
        "\r\n",
        "\n\n",
        "\n# Copyright (c) 2031 Some One\n",
        "\n© 2031 Nobody\n",
    ]
    rng = random.Random(0)
    texts = [" ; ".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    actual = collect_sorted_rows(
        scan_licences(documents(spark, enumerate(texts))), "doc_id", "digest"
    )
    assert actual == list(enumerate(map(reference_digest, texts)))


def test_job_supports_custom_licence_folder_and_spdx_suffixes(spark, tmp_path):
    (tmp_path / "own").mkdir()
    (tmp_path / "own" / "Own-1.0").write_text("Do as you like.")
    spdx_ids = ["GPL-2.0-only", "GPL-3.0-or-later", "LGPL-2.1"]
    texts = [
        *(f"// SPDX-License-Identifier: {spdx_id}" for spdx_id in spdx_ids),
        "do as you like",
    ]
    input_dir = write_tables(
        tmp_path, documents=pa.table({"doc_id": range(4), "text": texts})
    )
    result_df = jobs.document_licences(spark, input_dir, str(tmp_path / "own"))
    assert collect_sorted_rows(result_df, "doc_id", "licence") == list(
        enumerate([*spdx_ids, "Own-1.0"])
    )


def test_notices_match_only_whole_lines_or_paragraphs(spark):
    texts = [
        f"{text(1, 30)}\n# SPDX-License-Identifier: MPL-2.0\n(c) 2020 Nobody. All rights reserved.",
        f"{text(2, 30)}\n\nThis work is licenced under\nCC-BY-SA 4.0\n\n{text(3, 30)}",
        "This is not released under the MIT License.",
    ]
    assert collect_licence_matches(spark, texts) == [
        (None, [ALL_RIGHTS_RESERVED, "MPL-2.0"]),
        (None, ["CC-BY-SA-4.0"]),
        (None, []),
    ]


def test_bundled_texts_do_not_match_other_licences(spark):
    catalogue_df = load_bundled_licences(spark).withColumnRenamed("licence", "doc_id")
    assert scan_licences(catalogue_df).filter("notices <> array(doc_id)").count() == 0


def test_detects_notices_in_sample_data(spark, sample_dir):
    licence_by_line = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row["doc_id"]: ",".join(
            licence_by_line[line]
            for line in licence_by_line
            if line in row["text"].split("\n")
        )
        for row in sample_rows(sample_dir, "documents")
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_rows(
                jobs.document_licences(spark, sample_dir), "doc_id", "notices"
            )
        )
        == expected
    )


def test_handles_catalogue_too_large_to_broadcast(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(licences, "_BROADCAST_WORDINGS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    licence_texts = {
        "Own_long": "Do as\nyou like.",
        "Alias": "do as you like",
        "No": "",
    }
    for name, content in licence_texts.items():
        (tmp_path / f"{name}.txt").write_text(content)
    catalogue = read_licence_folder(spark, str(tmp_path))
    assert collect_licence_matches(spark, ["DO AS YOU LIKE", ""], catalogue) == [
        ("Alias", ["Alias", "Own"]),
        (None, []),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(text(i, 5) for i in range(40_000)) + "\n" + " -" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "© 2020 Nobody"),
        (4, MIT),
        (4, MIT),
        (None, MIT),
        (5, long_text),
    ]
    actual = collect_sorted_rows(
        scan_licences(documents(spark, rows)), "doc_id", "licence"
    )
    assert actual == [
        (1, None),
        (2, None),
        (3, None),
        (4, "MIT"),
        (4, "MIT"),
        (5, None),
        (None, "MIT"),
    ]
    assert collect_licence_matches(spark, []) == []
