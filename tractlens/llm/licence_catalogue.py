"""Reference texts for licence detection, as rows of ``licence`` and ``text``.

Licences are named by their SPDX identifiers. A licence may have any number of text variants, such
as its full text, a file header, or a one-sentence notice.
"""

from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.sources.workspace import create_literal_table

ALL_RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"

# Maps each licence family to the names used in notices and its released versions.
_LICENCE_FAMILIES = {
    "MIT": (["MIT"], []),
    "ISC": (["ISC"], []),
    "BSD-2-Clause": (["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"], []),
    "BSD-3-Clause": (["BSD 3-Clause", "3-Clause BSD", "New BSD"], []),
    "Unlicense": (["Unlicense"], []),
    "Apache": (["Apache", "Apache License"], [2.0]),
    "MPL": (["MPL", "Mozilla Public License"], [1.1, 2.0]),
    "GPL": (["GPL", "GNU GPL", "GNU General Public License"], [1.0, 2.0, 3.0]),
    "LGPL": (
        ["LGPL", "GNU LGPL", "GNU Lesser General Public License"],
        [2.0, 2.1, 3.0],
    ),
    "AGPL": (["AGPL", "GNU AGPL", "GNU Affero General Public License"], [3.0]),
    "GFDL": (["GFDL", "GNU FDL", "GNU Free Documentation License"], [1.2, 1.3]),
    "CC0": (["CC0", "Creative Commons Zero"], [1.0]),
    "CC-BY": (["CC BY", "Creative Commons Attribution"], [3.0, 4.0]),
    "CC-BY-SA": (["CC BY-SA", "Creative Commons Attribution-ShareAlike"], [3.0, 4.0]),
    "CC-BY-NC": (
        ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
        [3.0, 4.0],
    ),
    "CC-BY-ND": (
        ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
        [3.0, 4.0],
    ),
    "CC-BY-NC-SA": (["CC BY-NC-SA"], [3.0, 4.0]),
    "CC-BY-NC-ND": (["CC BY-NC-ND"], [3.0, 4.0]),
}
_NOTICE_PREFIXES = ["Licensed", "Released", "Distributed", "This work is licensed"]

# SPDX identifiers for these families also specify whether later versions are allowed.
_GNU_FAMILIES = ("GPL", "LGPL", "AGPL", "GFDL")

# Copies of a licence often end at this marker, omitting the "how to apply" appendix.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_bundled_licences(spark: SparkSession) -> DataFrame:
    """Load notices and full texts of common licences, with and without titles and appendices."""
    rows = [
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
        *_iter_notices(),
        *_iter_full_texts(),
    ]
    return create_literal_table(spark, rows, "licence string, text string")


def read_licence_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one catalogue row per ``<licence>.txt`` or ``<licence>_<variant>.txt`` file.

    The extension is optional. The SPDX licence list's text directory uses this layout.
    """
    files = spark.read.text(folder, wholetext=True)
    licence = F.regexp_replace("_metadata.file_name", r"_.*|\.txt$", "")
    return files.select(licence.alias("licence"), F.col("value").alias("text"))


def _iter_licence_names() -> Iterator[tuple[str, str]]:
    for family, (names, versions) in _LICENCE_FAMILIES.items():
        if not versions:
            yield from ((family, name) for name in names)
        for name, version, version_prefix in product(
            names, versions, ["", "v", "version "]
        ):
            for version_str in sorted({f"{version:g}", f"{version:.1f}"}):
                yield f"{family}-{version:.1f}", f"{name} {version_prefix}{version_str}"


def _iter_notices() -> Iterator[tuple[str, str]]:
    for licence in dict(_iter_licence_names()):
        for suffix in (
            ("", "-only", "-or-later") if licence.startswith(_GNU_FAMILIES) else ("",)
        ):
            yield licence + suffix, f"SPDX-License-Identifier: {licence}{suffix}"
    for (licence, name), prefix in product(_iter_licence_names(), _NOTICE_PREFIXES):
        yield licence, f"{prefix} under {name}."
        yield licence, f"{prefix} under the {name}."
        if "License" not in name:
            yield licence, f"{prefix} under the {name} License."


def _iter_full_texts() -> Iterator[tuple[str, str]]:
    for file in (resources.files(__package__) / "known_licences").iterdir():
        licence = file.name.removesuffix(".txt").split("_")[0]
        text = file.read_text("utf-8")
        titles = ("", f"{licence} License", f"The {licence} License ({licence})")
        bodies = dict.fromkeys([text, "".join(text.partition(_END_OF_TERMS)[:2])])
        for title, body in product(titles, bodies):
            yield licence, f"{title}\n{body}"
