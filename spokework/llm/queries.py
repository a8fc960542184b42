"""Corpus operators configured with production settings, callable as `query(spark, corpus_dir)`.

The directory contains one `<table>.parquet` per input table: `documents` (doc_id, text, lang),
`benchmark` (item_id, text) or `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.llm import (
    chat,
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    licenses,
    packing,
    pseudo_likelihood,
    simhash,
    substring_dedup,
)
from spokework.llm.tokenization import read_vocabulary

PACKING_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
PASSAGE_WORDS = 50


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


EXACT_DUPLICATE_GROUPS_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID of the document to keep."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, corpus_dir, "documents")
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 4096-token sequences."""
    return compute_packing_layout(read_corpus_table(spark, corpus_dir, "documents"))


def compute_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents and return the pieces, with token IDs replaced by a CRC32 checksum."""
    pieces = packing.pack_documents(
        docs, read_vocabulary(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html_extraction.extract_main_text(
        read_corpus_table(spark, corpus_dir, "pages")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~_is_held_out()))
    return language_id.identify_languages(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages and report the item with the largest overlap.

    `short_item_ids` lists items that match verbatim but are short enough to occur by chance.
    """
    docs = read_corpus_table(spark, corpus_dir, "documents")
    benchmark = read_corpus_table(spark, corpus_dir, "benchmark")
    lengths = F.col("matches.matched_chars")
    best_match = F.get(
        "matches", F.array_position(lengths, F.array_max(lengths)).cast("int") - 1
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        best_match["matched_chars"].alias("matched_chars"),
        (best_match["matched_chars"] / best_match["item_chars"]).alias("item_coverage"),
        F.col("short_matches.item_id").alias("short_item_ids"),
    )


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_string_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document statistics and an output hash.

    A 50-word passage is often under 400 bytes and is then retained. `n_passage_bytes` and
    `n_passages` count all repeated passages of at least 50 words, whether or not they are removed.
    """
    docs = read_corpus_table(spark, corpus_dir, "documents")
    passage_bytes = F.aggregate(
        "passages", F.lit(0), lambda acc, span: acc + (span.stop - span.start)
    )
    return substring_dedup.remove_repeated_strings(
        docs, passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(read_corpus_table(spark, corpus_dir, "documents"))


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.train_window_model(docs)
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows and hash the content recovered from them."""
    windows = chat.format_conversations(turns, read_vocabulary(CHAT_VOCABULARY))
    return chat.compute_conversation_digests(windows)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
