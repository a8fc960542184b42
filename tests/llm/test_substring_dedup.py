"""Tests for suffix arrays and substring deduplication."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from spokework.functions.joins import BROADCAST_LIMIT_SETTING
from spokework.llm import substring_dedup, suffix_array
from tests.llm.support import documents, generate_random_text
from tests.support import sort_rows


def brute_force_dedup(doc_ids, texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_id, data, doc_windows in zip(doc_ids, encoded_texts, windows):
        duplicate_mask = bytearray(len(data))
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            duplicate_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def brute_force_dedup_passages(texts, length):
    tokenized_texts = [
        list(re.finditer(rb"\S+", (text or "").encode())) for text in texts
    ]
    windows = [
        [words[i : i + length] for i in range(len(words) - length + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(
        tuple(word[0] for word in window)
        for doc_windows in windows
        for window in doc_windows
    )
    for text, doc_windows in zip(texts, windows):
        duplicate_mask = bytearray(len((text or "").encode()))
        for window in doc_windows:
            if counts[tuple(word[0] for word in window)] > 1:
                start, stop = window[0].start(), window[-1].end()
                duplicate_mask[start:stop] = b"x" * (stop - start)
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)]


def assert_matches_brute_force(spark, texts, length, doc_ids=None, **options):
    doc_ids = doc_ids or range(len(texts))
    docs_df = documents(spark, texts, doc_ids)
    rows = substring_dedup.remove_repeated_strings(docs_df, length, **options).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(doc_ids, texts, length))


def assert_passages_match_brute_force(
    spark, texts, passage_words, doc_ids=None, **options
):
    doc_ids = doc_ids or range(len(texts))
    docs_df = documents(spark, texts, doc_ids)
    rows = substring_dedup.remove_repeated_strings(
        docs_df, passage_words=passage_words, **options
    ).collect()
    actual = [
        (
            doc_id,
            size,
            list(map(tuple, spans)),
            bytes(deduped),
            list(map(tuple, passages)),
        )
        for doc_id, size, spans, deduped, passages in rows
    ]
    expected = zip(
        brute_force_dedup(doc_ids, texts, 400),
        brute_force_dedup_passages(texts, passage_words),
    )
    assert sort_rows(actual) == sort_rows(
        (*row, passages) for row, passages in expected
    )


@pytest.mark.parametrize("bulk_bucket_size", [0, 10**9])
def test_suffix_array_and_lcp_match_naive_sort(bulk_bucket_size, monkeypatch):
    monkeypatch.setattr(suffix_array, "_BULK_BUCKET_SIZE", bulk_bucket_size)
    rng = random.Random(0)
    fibonacci_words = [b"b", b"a"]
    for _ in range(12):
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    cases = [
        b"",
        b"\0" * 40,
        b"\xff\0" * 33,
        bytes(range(256)),
        bytes(range(256))[::-1],
    ]
    cases += fibonacci_words
    for alphabet in (b"\0\1", b"abc", bytes(range(256))):
        cases += [
            bytes(rng.choices(alphabet, k=size)) * rng.randint(1, 3)
            for size in range(70)
        ]
    for data in cases:
        expected = sorted(range(len(data)), key=lambda i: data[i:])
        suffix_offsets = suffix_array.suffix_array(np.frombuffer(data, np.uint8))
        assert suffix_offsets.tolist() == expected
        suffixes = [data[i:] for i in expected]
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        plcp = suffix_array.permuted_lcp(np.frombuffer(data, np.uint8), suffix_offsets)
        assert plcp[suffix_offsets].tolist() == expected_lcp


@pytest.mark.parametrize("alphabet", [(0, 256, 65_535, 65_536), range(1000)])
def test_suffix_array_and_lcp_support_multibyte_symbols(alphabet):
    data = random.Random(0).choices(alphabet, k=151) * 2
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    suffix_offsets = suffix_array.suffix_array(np.array(data, np.int32))
    assert suffix_offsets.tolist() == expected
    suffixes = [data[i:] for i in expected]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    plcp = suffix_array.permuted_lcp(np.array(data, np.int32), suffix_offsets)
    assert plcp[suffix_offsets].tolist() == expected_lcp


def test_removes_only_duplicates_meeting_min_length(spark):
    passage = generate_random_text(0, 400).replace("é", "e")
    long_text = generate_random_text(1, 30_000)
    texts = [
        f"<{passage[:400]}>",
        f"({passage[:400]})[{passage[500:899]}]",
        f"{{{passage[500:899]}}}",
        "a" * 401,
        "b" * 400,
        "xyz" * 2000,
        passage[1000:1300],
        passage[1300:1600],
        passage[1000:1600],
        long_text,
        long_text[32_000:34_000] + long_text[-450:],
        "é" + passage[1700:2099],
        "©" + passage[1700:2099],
        None,
        "",
        generate_random_text(2, 90),
        generate_random_text(2, 90),
    ]
    assert_matches_brute_force(spark, texts, 400, [None, *range(14), 99, 99])


@pytest.mark.parametrize("length", [1, 12])
def test_random_texts_match_brute_force_with_broadcast_disabled(
    spark, configure, length
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    assert_matches_brute_force(spark, [*texts, "c"], length)


def test_dedup_is_exact_when_passage_contexts_exceed_shard_size(spark):
    rng = random.Random(0)
    short_passage = generate_random_text(1, 99)[:25]
    long_passage = generate_random_text(2, 99)[:70]

    def generate_context():
        return "".join(rng.choices("abc", k=rng.randint(0, 30)))

    texts = [
        generate_context()
        + rng.choice([short_passage, long_passage])
        + generate_context()
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, texts + texts[:5], 48, shard_bytes=600)


def test_duplicate_passages_are_reported_regardless_of_byte_length(spark):
    passage = generate_random_text(0, 50)
    short_passage = generate_random_text(1, 49)
    long_text = generate_random_text(2, 40_000)
    texts = [
        f"before {passage} after",
        passage,
        " \n" + passage.replace(" ", "\t\r\n", 7) + " ",
        f"one {short_passage} two",
        f"three {short_passage} four",
        "a " * 51,
        "b " * 50,
        generate_random_text(3, 25),
        generate_random_text(4, 25),
        f"{generate_random_text(3, 25)} {generate_random_text(4, 25)}",
        long_text,
        " ".join(long_text.split()[32_740:32_800] + long_text.split()[-50:]),
        None,
        "",
        " \n ",
        generate_random_text(5, 55),
        generate_random_text(5, 55),
    ]
    assert len(passage.encode()) < 400
    assert_passages_match_brute_force(spark, texts, 50, [None, *range(14), 99, 99])


def test_all_passages_are_reported_when_contexts_exceed_shard_size(spark):
    rng = random.Random(0)
    short_passage = generate_random_text(1, 25)
    long_passage = generate_random_text(2, 52)

    def generate_context():
        return " ".join(rng.choices("ab", k=rng.randint(0, 20)))

    texts = [
        f"{generate_context()} {rng.choice([short_passage, long_passage])} {generate_context()}"
        for _ in range(100)
    ]
    assert_passages_match_brute_force(spark, texts + texts[:5], 50, shard_bytes=2000)


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_corpus_without_words_has_no_passages(spark, texts):
    assert_passages_match_brute_force(spark, texts, 1)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)
