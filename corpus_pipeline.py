"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the corpus
tables. All stages except the last preserve the input schema, including any extra columns.
No stage truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from spokework.llm import decontamination, exact_dedup, language_id, simhash
from spokework.llm.queries import compute_packing_layout, read_corpus_table
from spokework.storage.scratch import staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the documents' labels and drop documents in unknown languages.

    Texts that are null, empty or contain no letters are dropped. A null label only excludes a row
    from training, but the result is empty if all labels are null. IDs are ignored, and duplicate
    rows are kept.
    """
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest ID.

    Null text is treated as empty, null IDs sort lowest, and identical rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates.

    Null and empty texts match each other. Rows that share an ID are kept or dropped together, and
    rows with a null ID are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts are kept, and null or empty benchmark items match nothing. IDs are ignored,
    and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens.

    A null or empty text yields a single end token. Duplicate rows and null IDs are packed as usual.
    """
    return compute_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
