"""Tests for the predefined corpus queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from spokework.frames import create_local_df
from spokework.llm import queries
from spokework.llm.tokenization import read_vocabulary
from spokework.storage.scratch import staged
from tests.llm.support import (
    collect_by_id,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_simhash import classes, find_near_duplicate_pairs, reference_simhash
from tests.llm.test_substring_dedup import brute_force_dedup, brute_force_dedup_passages
from tests.support import assert_tables_equal, connect_duckdb, collect_sorted_rows


def load_document_texts(tables_dir):
    return dict(
        connect_duckdb(tables_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )


def test_exact_duplicate_groups_match_reference_sql(spark, small_tables):
    expected = (
        connect_duckdb(small_tables)
        .sql(queries.EXACT_DUPLICATE_GROUPS_SQL)
        .to_arrow_table()
    )
    assert_tables_equal(
        queries.exact_duplicate_groups(spark, small_tables).toArrow(), expected
    )


def test_packed_pieces_have_valid_checksums_and_low_padding(spark, tiny_tables):
    tokenizer = Tokenizer.from_str(read_vocabulary(queries.PACKING_VOCABULARY))
    token_ids = {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in load_document_texts(tiny_tables).items()
    }
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, tiny_tables).collect():
        sequence_lengths[piece.sequence_id] += piece.length
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_token_ids, "<u4"))
    assert sequence_lengths.total() == sum(map(len, token_ids.values()))
    assert (
        sum(4096 - n for n in sequence_lengths.values() if n.bit_count() > 1)
        < 0.01 * sequence_lengths.total()
    )


def test_simhash_components_match_pairwise_comparison(spark, tiny_tables):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in load_document_texts(tiny_tables).items()
    }
    components = {
        fp: members
        for members in classes(find_near_duplicate_pairs(set(fingerprints.values()), 4))
        for fp in members
    }
    expected = {
        doc_id: (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components.get(fp, {fp})
            ),
        )
        for doc_id, fp in fingerprints.items()
    }
    assert collect_by_id(queries.simhash_components(spark, tiny_tables)) == expected


def test_repeated_string_removal_matches_brute_force(spark, tiny_tables):
    texts = load_document_texts(tiny_tables)
    passages = dict(zip(texts, brute_force_dedup_passages(texts.values(), 50)))
    assert collect_sorted_rows(
        queries.repeated_string_removal(spark, tiny_tables)
    ) == sorted(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        + (sum(stop - start for start, stop in passages[doc_id]), len(passages[doc_id]))
        for doc_id, size, spans, deduped in brute_force_dedup(
            texts, texts.values(), 400
        )
    )


def test_duplicate_passage_under_400_bytes_is_reported_but_not_removed(spark, tmp_path):
    passage = generate_random_text(0, 51)
    texts = [
        f"{generate_random_text(1, 80)} one {passage}",
        f"{passage} two {generate_random_text(2, 80)}",
        generate_random_text(3, 200),
    ]
    docs_df = table(spark, "doc_id long, text string", enumerate(texts))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.repeated_string_removal(spark, str(tmp_path))
    passage_size = len(passage.encode())
    assert collect_sorted_rows(
        result_df, "doc_id", "n_removed", "n_passage_bytes", "n_passages"
    ) == [
        (0, 0, passage_size, 1),
        (1, 0, passage_size, 1),
        (2, 0, 0, 0),
    ]


def test_language_detection_is_accurate_on_held_out_documents(spark, small_tables):
    docs_df = queries.read_corpus_table(spark, small_tables, "documents")
    rows = (
        queries.document_languages(spark, small_tables)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_contamination_flags_benchmark_quotes_with_few_false_positives(
    spark, small_tables
):
    exact_matches = connect_duckdb(small_tables).sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    exact_matches = {doc_id for (doc_id,) in exact_matches.fetchall()}
    flagged_ids = set(
        collect_by_id(
            queries.benchmark_contamination(spark, small_tables).filter("contaminated")
        )
    )
    assert (
        exact_matches
        and exact_matches <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_matches)
    )


def test_each_pipeline_stage_removes_its_injected_document(spark, tiny_tables):
    docs_df = queries.read_corpus_table(spark, tiny_tables, "documents")
    benchmark_text = (
        queries.read_corpus_table(spark, tiny_tables, "benchmark").first().text
    )
    # Permute the words of a sample document so the new texts do not duplicate any existing one.
    words = max(load_document_texts(tiny_tables).values(), key=len).split()
    text, other_text = (
        " ".join(np.random.default_rng(seed).permutation(words)) for seed in (1, 2)
    )
    injected_texts = {
        -5: "12345",
        -4: text,
        -3: text,
        -2: text + " more",
        -1: f"{other_text} {benchmark_text}",
    }
    rows = [
        (doc_id, doc_text, None, None, None)
        for doc_id, doc_text in injected_texts.items()
    ]
    docs_df = docs_df.union(create_local_df(spark, rows, docs_df.schema))

    remaining_ids = set(injected_texts)
    for (_, stage), removed_id in zip(corpus_pipeline.STAGES, (-5, -4, -2, -1)):
        filtered_df = staged(stage(spark, docs_df, tiny_tables))
        remaining_ids.remove(removed_id)
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and set(collect_by_id(filtered_df.filter("doc_id < 0"))) == remaining_ids
        )
        docs_df = filtered_df
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tiny_tables)
    assert {row.doc_id for row in pieces_df.collect()} == set(collect_by_id(docs_df))
    assert docs_df.count() > 0.8 * len(load_document_texts(tiny_tables))


def test_each_pipeline_stage_handles_edge_case_rows_in_isolation(spark, tiny_tables):
    text = generate_random_text(1, 50)
    long_text = generate_random_text(2, 100_000)
    rows = [
        (1, None, "en"),
        (2, "", None),
        (3, text, "en"),
        (3, text, "en"),
        (None, long_text, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string, lang string", rows)
    )
    *filtered_dfs, pieces_df = (
        stage(spark, docs_df, tiny_tables) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for df in filtered_dfs
    ] == [
        [3, 3, None],
        [2, 3, None],
        [1, 3, 3, None],
        [1, 2, 3, 3, None],
    ]
    assert collect_sorted_rows(pieces_df.groupBy("doc_id").sum("length"))[:2] == [
        (1, 1),
        (2, 1),
    ]


def test_pipeline_handles_empty_corpus(spark, tiny_tables, tmp_path):
    for table_name in ("documents", "benchmark"):
        empty_df = queries.read_corpus_table(spark, tiny_tables, table_name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
