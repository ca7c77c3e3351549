"""Jobs that run the corpus operators on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn,
role, text). Each job returns a report with one row per document, page, piece or node. Large
values are reported as digests, so the output of two runs is cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import (
    decontamination,
    exact_duplicates,
    html_templates,
    language_id,
    licences,
    near_duplicates,
    packing,
    personal_data,
    token_records,
    toxicity,
    warc,
)
from tractlens.llm.bloom import bloom_prefilter
from tractlens.llm.licence_catalogue import load_bundled_licences, read_licence_folder
from tractlens.llm.list_digests import hash_sorted_ids
from tractlens.llm.merkle import MerkleManifest, sibling_digests
from tractlens.llm.phrase_index import PhraseIndex
from tractlens.llm.prefix_trie import PrefixTrie, build_trie
from tractlens.llm.runtime import WRITE_SETTINGS, store
from tractlens.llm.tokenization import TOKEN_ID, get_tokenizer_path
from tractlens.operators.joins import lookup_join
from tractlens.session import default_settings
from tractlens.sources.releases import publishing
from tractlens.sources.tables import DataDir, Tables
from tractlens.sources.workspace import create_literal_table, new_temp_path

SEQUENCE_TOKENS = 4096
SEQUENCES_TABLE = "sequences"
TOXICITY_MODEL = "toxicity_model"


def near_duplicate_groups(
    spark: SparkSession, data_dir: DataDir, similarity: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    docs = _read_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(docs, similarity).drop("text_key")


def page_texts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract the main text of each page, removing its host's template boilerplate."""
    extracted = html_templates.extract_main_text(_read_table(spark, data_dir, "pages"))
    return extracted.drop("slots").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def personal_data_spans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each document's PII as ``kind:start:end``, with counts and a digest of seed spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    seed_kinds = list(personal_data.SEED_PATTERNS)
    return personal_data.find_personal_data(
        _read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in seed_kinds
        ),
        F.sha2(format_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it.

    If ``output_dir`` is set, later runs are incremental and process only new files.
    """
    input_pattern = Tables(spark, data_dir).parquet_pattern("documents")
    dedup_state = exact_duplicates.track_duplicates(spark, input_pattern, output_dir)
    return exact_duplicates.resolve_duplicate_groups(dedup_state).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and report each record."""
    output_path = output_dir or new_temp_path(spark, "archives")
    warc.write_archives(_read_table(spark, data_dir, "pages"), output_path)
    records = warc.resolve_revisits(warc.read_archives(spark, output_path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def document_licences(
    spark: SparkSession, data_dir: DataDir, licence_folder: str | None = None
) -> DataFrame:
    """Return each document's full-text licence match and the licences named in its notices.

    Licence texts in ``licence_folder`` are added to the bundled catalogue.
    """
    catalogue = load_bundled_licences(spark)
    if licence_folder:
        catalogue = catalogue.union(read_licence_folder(spark, licence_folder))
    return licences.scan_licences(
        _read_table(spark, data_dir, "documents"), catalogue
    ).select(
        "doc_id",
        "licence",
        F.array_join("notices", ",").alias("notices"),
        F.lower(F.hex("digest")).alias("canonical_sha256"),
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 0,
) -> DataFrame:
    """Write the documents' token ids as binary records, then read back and report each record."""
    output_path = output_dir or new_temp_path(spark, "tokens")
    docs = _read_table(spark, data_dir, "documents")
    path = get_tokenizer_path(tokenizer, tokenizer_dir)
    token_records.write_token_records(docs, output_path, path, end_id)
    n_tokens = (F.length("ids") / TOKEN_ID.itemsize).cast("bigint")
    return token_records.read_token_records(spark, output_path).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each document's language, holding out a quarter of them to measure accuracy."""
    predictions = with_language_predictions(
        _read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    held_out = _is_in_fold(2, 4).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def benchmark_overlap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    index = PhraseIndex.build(_read_table(spark, data_dir, "documents"))
    return decontamination.find_contamination(
        index, _read_table(spark, data_dir, "benchmark")
    ).select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: DataDir,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Bin-pack documents into sequences, splitting long ones, and return each piece's position."""
    return build_packing_layout(
        _read_table(spark, data_dir, "documents"), capacity, tokenizer_dir
    )


def conversation_prefixes(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Report each distinct conversation prefix and how much text sharing it would save.

    Publishes the trie as ``prefix_nodes``, and each conversation's last node as ``prefix_ends``.
    """
    trie = build_trie(_read_table(spark, data_dir, "conversations"))
    with publishing(spark, output_dir) as release:
        release.write_all({"prefix_nodes": trie.nodes, "prefix_ends": trie.ends})
    return build_prefix_report(
        PrefixTrie(release.read("prefix_nodes"), release.read("prefix_ends"))
    )


def publish_manifest(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish the documents' Merkle manifest and return each document's inclusion proof."""
    return MerkleManifest.build(
        _read_table(spark, data_dir, "documents"), output_dir
    ).proofs()


def verify_documents(
    spark: SparkSession, data_dir: DataDir, manifest_dir: str
) -> DataFrame:
    """Verify each document against a published Merkle manifest."""
    manifest = MerkleManifest.open(spark, manifest_dir)
    return build_verification_report(
        manifest, _read_table(spark, data_dir, "documents")
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    min_score: float = 0.7,
) -> DataFrame:
    """Train a toxicity classifier, holding out a third of the documents, and score them all.

    Publishes the classifier as ``toxicity_model``. An id with conflicting labels is treated as
    toxic.
    """
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _is_in_fold(1, 3)
    doc_id = F.col("doc_id").cast("bigint")
    labels = _read_table(spark, data_dir, "labels").select(
        doc_id, F.col("toxic").cast("int")
    )
    eligible_labels = labels.filter(~is_held_out & F.col("toxic").isin(0, 1))
    train_labels = store(
        eligible_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    texts = bloom_prefilter(docs.select(doc_id, "text"), train_labels, "doc_id")
    model = toxicity.fit_toxicity(lookup_join(texts, train_labels, ["doc_id"], "inner"))
    with publishing(spark, output_dir) as release:
        release.write(
            TOXICITY_MODEL,
            create_literal_table(spark, [(model.to_json(),)], "model string"),
        )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", _predicted_label(min_score)
    )


def screen_toxicity(
    spark: SparkSession, data_dir: DataDir, model_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Score each document with the classifier that ``toxicity_scores`` published."""
    model = toxicity.ToxicityModel.from_json(
        _read_table(spark, model_dir, TOXICITY_MODEL).first().model
    )
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "score", _predicted_label(min_score)
    )


JOBS = (
    near_duplicate_groups,
    page_texts,
    personal_data_spans,
    exact_duplicate_groups,
    archive_pages,
    document_licences,
    export_token_ids,
    document_languages,
    benchmark_overlap,
    packed_sequences,
    conversation_prefixes,
    publish_manifest,
    verify_documents,
    toxicity_scores,
    screen_toxicity,
)


def with_language_predictions(docs: DataFrame) -> DataFrame:
    """Add language predictions to all documents, using dictionaries from the training split."""
    dictionaries = language_id.build_dictionaries(docs.filter(~_is_in_fold(2, 4)))
    return language_id.identify_languages(docs, dictionaries)


def build_packing_layout(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 1,
) -> DataFrame:
    """Return each document piece's packed position, with a checksum instead of its token ids."""
    pieces = packing.tokenize_into_pieces(
        docs, get_tokenizer_path(tokenizer, tokenizer_dir), end_id, capacity
    )
    return packing.pack_pieces(pieces.drop("ids"), capacity)


def publish_sequences(
    docs: DataFrame,
    output_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 1,
) -> DataFrame:
    """Publish packed token ids as ``sequences``; return the :func:`build_packing_layout` report."""
    spark = docs.sparkSession
    path = get_tokenizer_path(tokenizer, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(docs, path, end_id, capacity, narrow=True)
    layout, sequences = packing.pack_and_assemble(pieces, capacity)
    with default_settings(spark, WRITE_SETTINGS), publishing(
        spark, output_dir
    ) as release:
        release.write(SEQUENCES_TABLE, sequences)
    return layout


def build_prefix_report(trie: PrefixTrie) -> DataFrame:
    """Report each node by minimum ``conv_id`` and depth, with a digest of the ids ending there."""
    digests = hash_sorted_ids(trie.ends, "node", "conv_id")
    return trie.nodes.join(digests.hint("merge"), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def build_verification_report(manifest: MerkleManifest, docs: DataFrame) -> DataFrame:
    """Return each document's verification result, with a digest instead of the full proof."""
    proof_sha256 = F.sha2(F.array_join(sibling_digests("proof"), ""), 256).alias(
        "proof_sha256"
    )
    return manifest.verify(docs).select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null id returns false."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _predicted_label(min_score: float) -> Column:
    return (F.col("score") >= min_score).cast("int").alias("predicted")


def _read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    return Tables(spark, data_dir).as_stored(name)
