"""Finding personal data with built-in functions only.

E-mail addresses, IP addresses, card numbers and phone numbers of a fixed form are the seeds. The
words around them become patterns, which :mod:`tractlens.llm.pattern_bootstrap` scores. Trusted
patterns then find identifiers in forms that no rule describes, such as a local phone number after
"call me on".
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.llm.bloom import bloom_prefilter
from tractlens.llm.pattern_bootstrap import bootstrap_labels
from tractlens.llm.runtime import store
from tractlens.llm.texts import text_key, text_or_empty
from tractlens.operators.joins import lookup_join

# The possessive repeats and the look-behinds change no match. They keep the time linear, and the
# stack flat, on very long runs of digits or letters.
SEED_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LEARNED_PREFIX = "learned_"

# What could be an identifier: groups of digits, or a token with a digit, an @ or an underscore.
_CANDIDATE_KIND = "candidate"
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\w@.%+/-])(?:[+(]{0,2}[0-9](?:(?:\) ?| ?\(|[ ./-])?[0-9])++(?![.%+/-]?[\p{L}_@])"
    r"|(?=[\p{L}.%+/-]*+[0-9@_])[\p{L}\w@]++(?:[.%+/-]++[\p{L}\w@]++)*+)"
)

# A text up to the end of its second word.
_TWO_WORDS_PATTERN = r"\A(?:\P{L}*+\p{L}++){1,2}"


def find_personal_data(
    docs: DataFrame,
    min_support: int = 3,
    min_confidence: float = 0.65,
    min_specificity: float = 0.1,
) -> DataFrame:
    """Each row's ``doc_id`` with the ``spans`` of its ``text``, as ``kind``, ``start`` and ``end``.

    Positions count code points from 0, the end is exclusive, and spans are ordered by start and
    then by kind as in ``SEED_PATTERNS``. Seeds always stay. Learned spans never overlap them, and
    have the kind of their seeds with ``learned_`` in front.

    A pattern is the one or two words before or after an identifier, and whether that is a number.
    It is trusted with ``min_support`` distinct instances and ``min_confidence``, provided that at
    least ``min_specificity`` of all uses of its words in the corpus stand beside such an
    identifier. A seed is marked wherever else it stands. So is a learned identifier, if
    ``min_specificity`` of its uses have the pattern that found it; a number that is everywhere is
    marked only within that pattern.

    A null or empty text has no spans, and a text of any length is searched whole. Every row is
    answered, whether its id is null or repeated, and no rows give none. Other columns are ignored.
    """
    texts = docs.select(text_key(), text_or_empty())
    mentions = store(_extract_mentions(texts))
    seeds = mentions.filter(F.col("kind") != _CANDIDATE_KIND)
    edges = _build_pattern_edges(mentions, texts, min_support, min_specificity)
    known = seeds.select("instance", "kind").distinct()
    labels = bootstrap_labels(edges, known, min_support, min_confidence)

    found = seeds.unionByName(
        _label_candidate_mentions(mentions, labels, min_specificity)
    )
    rank = F.array_position(F.lit(list(SEED_PATTERNS)), F.col("kind"))
    span = F.struct("kind", "start", "end").alias("span")
    in_order = F.sort_array(F.collect_list(F.struct("start", rank, span)))
    spans = found.groupBy("text_key").agg(in_order["span"].alias("spans"))
    answered = lookup_join(
        store(docs.select("doc_id", text_key())), store(spans), ["text_key"]
    )
    return answered.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _label_candidate_mentions(
    mentions: DataFrame, labels: DataFrame, min_specificity: float
) -> DataFrame:
    """The mentions of candidates that have a label, under its kind."""
    candidates = mentions.filter(F.col("kind") == _CANDIDATE_KIND).drop("kind")
    is_explained = F.isnull("pattern") | F.array_contains(
        _context_patterns(), F.col("pattern")
    )
    labelled = store(
        lookup_join(candidates, labels, ["instance"], "inner").withColumns(
            {
                "kind": F.concat(F.lit(LEARNED_PREFIX), "kind"),
                "is_explained": is_explained,
            }
        )
    )
    share = F.expr("sum(if(is_explained, copies, 0)) / sum(copies) AS share")
    shared = lookup_join(
        labelled, store(labelled.groupBy("instance").agg(share)), ["instance"]
    )
    is_marked = F.col("is_explained") | (F.col("share") >= min_specificity)
    return shared.filter(is_marked).select(mentions.columns)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """The valid seeds and the candidates beside them, once per distinct text, in context."""
    patterns = SEED_PATTERNS | {_CANDIDATE_KIND: _CANDIDATE_PATTERN}
    matches = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(p), 0).alias("all"),
        )
        for kind, p in patterns.items()
    ]
    # The stretches between the matches give their positions and their context.
    gaps = [
        F.when(F.col("kind") == kind, F.split("text", p))
        for kind, p in patterns.items()
    ]

    def in_context(instance: Column, no: Column) -> Column:
        before = F.get("gaps", no)
        after = F.get("gaps", no + 1)
        return F.struct(
            no.alias("no"),
            instance.alias("instance"),
            F.length(before).alias("skipped"),
            _extract_words(
                F.reverse(F.regexp_extract(F.reverse(before), _TWO_WORDS_PATTERN, 0))
            ).alias("before"),
            _extract_words(F.regexp_extract(after, _TWO_WORDS_PATTERN, 0)).alias(
                "after"
            ),
        )

    in_turn = Window.partitionBy("text_key", "kind").orderBy("no")
    located = (
        texts.filter(F.col("text").rlike("[0-9@_]"))
        .select("text_key", "text", F.inline(F.array(*matches)))
        .filter(F.size("all") > 0)
        .select("text_key", "kind", "all", F.coalesce(*gaps).alias("gaps"))
        .select("text_key", "kind", F.inline(F.transform("all", in_context)))
        .groupBy("text_key", "kind", "no", "instance", "skipped", "before", "after")
        .agg(F.count("*").alias("copies"))
        .repartition("text_key")
        .withColumn("end", F.sum(F.col("skipped") + F.length("instance")).over(in_turn))
        .withColumn("start", F.col("end") - F.length("instance"))
        .filter(_is_valid_mention())
    )

    is_seed = F.col("kind") != _CANDIDATE_KIND
    whole = Window.partitionBy("text_key")
    seeds_reach = F.max(F.when(is_seed, F.col("end"))).over(whole.orderBy("start"))
    next_seed = F.min(F.when(is_seed, F.col("start"))).over(
        whole.orderBy(F.desc("start"))
    )
    overlaps = ((seeds_reach > F.col("start")) | (next_seed < F.col("end"))).eqNullSafe(
        True
    )
    clear = located.withColumn("is_clear", is_seed | ~overlaps).filter("is_clear")
    return clear.drop("no", "skipped", "is_clear")


def _is_valid_mention() -> Column:
    digits = F.regexp_replace("instance", "[^0-9]+", "")

    def add_luhn_digit(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, 1).cast("int") * (2 - place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    luhn_sum = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_luhn_digit
    )
    tests = {
        "email": F.lit(True),
        "ip": F.forall(
            F.split("instance", r"\."), lambda part: part.cast("double") <= 255
        ),
        "card": F.when(F.length(digits).between(12, 19), luhn_sum % 10 == 0).otherwise(
            False
        ),
        "phone": F.length(digits).between(9, 15),
        _CANDIDATE_KIND: F.lit(True),
    }
    return F.coalesce(
        *(F.when(F.col("kind") == kind, test) for kind, test in tests.items())
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _context_patterns() -> Column:
    """The four patterns of a mention. One for which it has too few words has a null phrase."""
    is_number = (~F.col("instance").rlike(r"[\p{L}@_]")).alias("is_number")
    places = [("before", [-1]), ("before", [-2, -1]), ("after", [1]), ("after", [1, 2])]
    patterns = []
    for side, numbers in places:
        words = F.array(*(F.try_element_at(side, F.lit(number)) for number in numbers))
        phrase = F.when(F.size(side) >= len(numbers), F.array_join(words, " "))
        patterns.append(
            F.struct(F.lit(side).alias("side"), phrase.alias("phrase"), is_number)
        )
    return F.array(*patterns)


def _build_pattern_edges(
    mentions: DataFrame, texts: DataFrame, min_support: int, min_specificity: float
) -> DataFrame:
    """The instances of the patterns that are frequent and specific enough to be scored."""
    edges = store(
        mentions.select(
            F.explode(_context_patterns()).alias("pattern"), "instance", "copies"
        )
        .filter("pattern.phrase IS NOT NULL")
        .groupBy("pattern", "instance")
        .agg(F.sum("copies").alias("uses"))
    )

    # To find anything, a pattern needs its support and one instance more.
    frequent = store(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("instances"), F.sum("uses").alias("uses"))
        .filter(F.col("instances") > min_support)
        .select("pattern", "pattern.phrase", "uses")
    )
    counted = frequent.join(_count_phrases(texts, frequent.select("phrase")), "phrase")
    specific = counted.filter(F.col("uses") >= min_specificity * F.col("count")).select(
        "pattern"
    )
    return store(
        lookup_join(edges.drop("uses"), store(specific), ["pattern"], "left_semi")
    )


def _count_phrases(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often the wanted words and pairs of words, and a few others, occur in the whole corpus.

    Two filters of bounded size keep the rest out of the count. A pair is not even formed unless its
    first word begins a wanted phrase.
    """
    worded = texts.select(_extract_words(F.col("text")).alias("words"))
    words = worded.selectExpr("words", "posexplode(words) AS (no, word)")
    first_words = wanted.selectExpr("substring_index(phrase, ' ', 1) AS word")
    phrases = bloom_prefilter(words, first_words, "word").selectExpr(
        "explode(array(word, word || ' ' || get(words, no + 1))) AS phrase"
    )
    return bloom_prefilter(phrases, wanted, "phrase").groupBy("phrase").count()
