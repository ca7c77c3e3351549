"""Licence detection by hashing normalised text.

Documents and reference texts are normalised the same way, broadly following the SPDX matching
guidelines, and joined on the SHA-256 digest of the result. Matches are therefore exact apart from
formatting: changing a single word of a licence prevents a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.llm.licence_catalogue import load_bundled_licences
from tractlens.llm.runtime import store
from tractlens.llm.texts import sha256_of, text_key, text_or_empty
from tractlens.operators.joins import lookup_join

# Maps spelling variants to their canonical form. Applied as lowercase substring replacements.
EQUIVALENT_SPELLINGS = {
    "acknowledgment": "acknowledgement",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches boilerplate copyright statements within a licence text, regardless of line breaks: the
# publisher's own statement, whose address has changed over the years, and the placeholders in the
# appendix.
_STOCK_CLAIM = (
    r"copyright[^\w(©<\[{]++(?:\(c\)|©)?(?:"
    r"[\W0-9]++free\W++software\W++foundation(?s:.{0,200}?)(?=everyone\W++is\W++permitted)|"
    r"(?:\W*+(?:year|yyyy|19xx|19yy|your\W++name|name\W++of\W++(?:author|copyright\W++owner)|_++)"
    r"\b)++)"
)

# Other statements have a symbol, year or placeholder after "copyright", unlike the phrase
# "copyright notice". The match stops at the end of the line or at a known licence opening.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}(©\n]*+(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\) *+[0-9]{4})"
    r".*?(?=all\W++rights\W++reserved|permission\W++(?:is|to)\b|redistribution\W++and\W++use"
    r"|licensed\W++under|this\W++(?:program|library)\W++is|$)"
)

# Matches the number or letter of a list item anywhere in a line, since rewrapping can move it.
# Numbers that follow a licence name or "version" are preserved as version numbers.
_LIST_MARKER = (
    r"(?<![\p{L}\p{N}.])(?:[a-z]|[ivx]{2,4}|(?=[0-9])"
    r"(?<!(?:version|gpl|mpl|apache|licen[cs]e|cc0|zero|by|sa|nc|nd|attribution|alike|commercial"
    r"|derivatives)[^\p{L}\p{N}.:;]{1,200})[0-9]{1,2})[.)](?![\p{L}\p{N}])"
)

# Maximum number of catalogue rows for a broadcast join (about 20 MB as a hash table).
_BROADCAST_WORDINGS = 200_000


def normalize_lines(text: Column) -> Column:
    """Normalise each line to lowercase letters and digits with canonical spellings.

    Copyright statements and list markers are removed.
    """
    lines = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    for pattern in (_STOCK_CLAIM, _COPYRIGHT_LINE, _LIST_MARKER):
        lines = F.regexp_replace(lines, pattern, "")
    for variant, canonical in ({"&": "and"} | EQUIVALENT_SPELLINGS).items():
        lines = F.replace(lines, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(F.replace(lines, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``licence``, ``notices`` and normalised text ``digest``.

    ``licence`` is the licence matching the full text, or null. ``notices`` is a sorted list of the
    licences matching the full text or any complete paragraph or line. ``catalogue`` has the columns
    ``licence`` and ``text``, and defaults to the bundled catalogue.

    Null, empty and copyright-only texts match nothing. If licences share a text, ``licence`` is the
    first in sort order. Texts are hashed without truncation. Returns one row per input row,
    regardless of its id, so empty input gives empty output. Other columns are ignored.
    """
    catalogue = (
        load_bundled_licences(docs.sparkSession) if catalogue is None else catalogue
    )
    variants = catalogue.select(
        "licence", normalize_lines(text_or_empty()).alias("lines")
    )
    variants = variants.filter(
        F.col("licence").isNotNull() & F.col("lines").rlike("[^\n]")
    )
    lookup = store(
        variants.select(_digest(F.col("lines")).alias("part"), "licence").distinct()
    )

    texts = docs.select(
        "doc_id", text_key(), normalize_lines(text_or_empty()).alias("lines")
    )
    passages = F.array_remove(
        F.array_union(F.split("lines", "\n\n+"), F.split("lines", "\n")), ""
    )
    doc_digests = store(
        texts.select(
            "doc_id",
            "text_key",
            _digest(F.col("lines")).alias("digest"),
            F.transform(passages, _digest).alias("parts"),
        )
    )
    candidate_digest = F.explode(F.array_append("parts", F.col("digest")))
    candidates = doc_digests.select(
        "text_key", "digest", candidate_digest.alias("part")
    )
    if lookup.count() <= _BROADCAST_WORDINGS:
        matches = candidates.join(F.broadcast(lookup), "part")
    else:
        matches = lookup_join(candidates, lookup, ["part"], "inner")
    matches_by_text = matches.groupBy("text_key").agg(
        F.min(F.when(F.col("part") == F.col("digest"), F.col("licence"))).alias(
            "licence"
        ),
        F.sort_array(F.collect_set("licence")).alias("notices"),
    )
    return lookup_join(
        doc_digests.drop("parts"), store(matches_by_text), ["text_key"]
    ).select(
        "doc_id", "licence", F.coalesce("notices", F.array()).alias("notices"), "digest"
    )


def _digest(lines: Column) -> Column:
    """Hash normalised lines, ignoring line breaks.

    Phrases are normalised here because they may span lines. "Copyright owner" becomes "copyright
    holder", and "all rights reserved" before other text is dropped as a copyright statement suffix.
    """
    joined = F.replace(lines, F.lit("\n"))
    joined = F.replace(joined, F.lit("copyrightowner"), F.lit("copyrightholder"))
    return sha256_of(F.regexp_replace(joined, "allrightsreserved(?=.)", ""))
