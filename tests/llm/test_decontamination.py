"""Tests for benchmark decontamination."""

import random
import re

import pyarrow as pa
import pytest

from spokework.llm import decontamination
from spokework.llm.decontamination import MatchRule, QGramIndex
from tests.llm.support import documents, generate_random_text, table
from tests.support import collect_sorted_rows


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance from pattern to any substring of text, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def brute_force_matches(text, items, rule):
    def normalize(raw):
        return " ".join(re.findall(r"[^\W_]+", raw.lower()))

    for item_id, item in ((item_id, normalize(raw)) for item_id, raw in items):
        window = min(len(item), rule.window)
        max_edits = min(window * rule.max_edits // rule.window, window // rule.q - 1)
        starts = range(len(item) - window + 1) if len(item) >= rule.min_chars else ()
        distances = {
            start: substring_edit_distance(
                item[start : start + window], normalize(text)
            )
            for start in starts
        }
        covered = {
            start + n
            for start in distances
            if distances[start] <= max_edits
            for n in range(window)
        }
        if covered:
            yield item_id, len(item), len(covered), min(distances.values())


def corrupt_text(rng, text, num_edits):
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "é"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("seed", range(12))
def test_qgram_search_matches_brute_force(seed, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 200 if seed % 2 else 10**6)
    monkeypatch.setattr(decontamination, "_CHARS_AT_ONCE", 10**6 if seed % 3 else 50)
    rng = random.Random(seed)
    rule = MatchRule(window=16, max_edits=3, q=3, min_chars=6)

    def generate_noise(max_length):
        return "".join(
            rng.choices("abcÉ ."[: 2 + seed % 5], k=rng.randint(0, max_length))
        )

    items = [(n, generate_noise(36)) for n in range(6)]
    corrupted_passages = (
        corrupt_text(rng, rng.choice(items)[1], rng.randint(0, 7)) for _ in range(14)
    )
    texts = [
        generate_noise(20) + passage + generate_noise(20)
        for passage in corrupted_passages
    ] + [""]
    actual = QGramIndex(items, rule).search(pa.array(texts)).to_pylist()
    expected = [list(brute_force_matches(text, items, rule)) for text in texts]
    assert [
        [tuple(match.values()) for match in matches] for matches in actual
    ] == expected
    assert any(expected)


@pytest.mark.parametrize("block_chars", [300, 10**6])
def test_detects_fuzzy_and_partial_matches_and_keeps_clean_documents(
    spark, block_chars
):
    first = generate_random_text(1, 50)
    second = generate_random_text(2, 50)
    items = [
        (1, first),
        (2, second),
        (3, None),
        (4, ""),
        (5, "ka lo"),
        (None, "z" * 500),
    ]
    benchmark_df = table(spark, "item_id long, text string", items)
    cases = [
        (0, generate_random_text(3, 100_000) + " " + first, [1]),
        (1, second.upper().replace(" ", ",\n"), [2]),
        (
            2,
            f"{first[40:120]} {generate_random_text(4, 9)} {second[:30]}x{second[32:70]}",
            [1, 2],
        ),
        (3, first[:40], []),
        (4, first[40:80], []),
        (5, None, []),
        (6, "", []),
        (6, "", []),
        (None, "z" * 3000, [None]),
    ]
    ids, texts, _ = zip(*cases)
    docs_df = documents(spark, texts, ids)
    matches_df = decontamination.find_contamination(
        docs_df, benchmark_df, block_chars=block_chars
    )
    assert collect_sorted_rows(matches_df, "doc_id", "matches.item_id") == [
        (n, hits) for n, _, hits in cases
    ]
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, block_chars=block_chars
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (n, text) for n, text, hits in cases if not hits
    ]


def test_multi_block_search_matches_single_block_without_staging_text(
    spark, own_scratch
):
    passages = [generate_random_text(n, 50) for n in range(3)]
    items = [(0, passages[0]), *enumerate(passages)]
    benchmark_df = table(spark, "item_id long, text string", items)
    contaminated = " ".join([generate_random_text(7, 50_000), *passages])
    docs_df = documents(
        spark,
        [contaminated, contaminated, generate_random_text(8, 50_000), passages[1]],
        [1, 1, 1, None],
    )
    multi_block_df = decontamination.find_contamination(
        docs_df, benchmark_df, block_chars=1
    )
    single_block_df = decontamination.find_contamination(docs_df, benchmark_df)
    assert sorted(multi_block_df.collect(), key=str) == sorted(
        single_block_df.collect(), key=str
    )
    assert sorted(len(row.matches) for row in multi_block_df.collect()) == [0, 1, 4, 4]
    assert sum(path.stat().st_size for path in own_scratch.rglob("*.parquet")) < 50_000


@pytest.mark.parametrize("block_chars", [40, 10**6])
def test_short_items_are_reported_separately_on_exact_full_match(spark, block_chars):
    # The questions are synthetic.
    question = "Who built the café?"
    passage = generate_random_text(1, 50)
    items = [
        (1, question),
        (2, question.upper()),
        (3, "Yes"),
        (4, "?"),
        (5, None),
        (6, passage),
    ]
    benchmark_df = table(spark, "item_id long, text string", items)
    cases = [
        (question, [], [1, 2]),
        ("Quiz: WHO built,\nthe café... yes, yes", [], [1, 2, 3]),
        ("Who built the cafés? Eyes built the café", [], []),
        ("Who built", [], []),
        ("the café", [], []),
        (f"{passage} yes", [6], [3]),
        (None, [], []),
    ]
    docs_df = documents(spark, (text for text, _, _ in cases)).coalesce(1)
    matches_df = decontamination.find_contamination(
        docs_df, benchmark_df, block_chars=block_chars
    )
    assert collect_sorted_rows(
        matches_df, "doc_id", "matches.item_id", "short_matches.item_id"
    ) == [(n, *hits) for n, (_, *hits) in enumerate(cases)]
    for drop_short, expected_ids in ((False, [0, 1, 2, 3, 4, 6]), (True, [2, 3, 4, 6])):
        clean_df = decontamination.drop_contaminated(
            docs_df,
            benchmark_df,
            block_chars=block_chars,
            drop_short_matches=drop_short,
        )
        assert collect_sorted_rows(clean_df, "doc_id") == [(n,) for n in expected_ids]


def test_handles_empty_inputs(spark):
    benchmark_df = table(
        spark, "item_id long, text string", [(1, generate_random_text(1, 50))]
    )
    assert (
        decontamination.find_contamination(documents(spark, []), benchmark_df).count()
        == 0
    )
    docs_df = documents(spark, [generate_random_text(1, 50)])
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    )


def test_match_rule_rejects_parameters_that_allow_false_negatives():
    with pytest.raises(ValueError):
        MatchRule(window=50, max_edits=5, q=9)
