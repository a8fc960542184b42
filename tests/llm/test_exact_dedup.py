"""Tests for exact deduplication."""

import hashlib

import pytest

from spokework.llm import exact_dedup
from tests.llm.support import assert_no_python_udfs, documents
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("heavy_share", [0.001, 0.2, 1])
def test_results_are_independent_of_heavy_hitter_threshold(spark, heavy_share):
    long_text = "long " * 100_000
    texts = [
        "Café",
        "CAFé",
        "CAFÉ",
        None,
        "",
        "café",
        long_text + "a",
        long_text + "b",
        "x",
        "x",
        "y",
    ]
    docs_df = documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 8, 8, None])
    groups_df = exact_dedup.find_exact_duplicates(docs_df, heavy_share=heavy_share)
    assert collect_sorted_rows(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (0, 5, 3, False),
        (1, 5, 3, False),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 3, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (8, 8, 2, True),
        (None, None, 1, True),
    ]
    digest = hashlib.sha256("café".encode()).hexdigest()
    assert groups_df.filter("doc_id = 1").first().text_sha256 == digest
    assert_no_python_udfs(groups_df)

    deduped_df = exact_dedup.drop_exact_duplicates(docs_df, heavy_share=heavy_share)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (2,),
        (4,),
        (5,),
        (6,),
        (7,),
        (8,),
        (None,),
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, configure):
    configure("spark.sql.shuffle.partitions", 30)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    digests_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'third', if(id % 90 = 1, 'just', string(id))) text_sha256",
    )
    heavy_hitters_df = exact_dedup.find_heavy_hitters(digests_df, heavy_share=0.01)
    assert collect_sorted_rows(heavy_hitters_df) == [
        ("just", 89_911, 1000),
        ("third", 89_997, 30_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).count() == 0
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).count() == 0
