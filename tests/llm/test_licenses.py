"""Tests for license detection."""

import random
import re
from itertools import combinations, pairwise

import pytest

from spokework.llm.license_templates import TEMPLATES
from spokework.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_random_text,
)
from tests.support import collect_sorted_rows


def dice(left, right):
    a, b = (set(pairwise(text.split())) for text in (left, right))
    return 2 * len(a & b) / max(len(a) + len(b), 1)


def max_dice_coefficient(text, template):
    """Return the highest Dice coefficient of a single-line text or any of its word spans, by brute force."""
    bigrams = list(pairwise(text.split()))
    template_bigrams = set(pairwise(template.split()))
    spans = (
        set(bigrams[start:stop])
        for start, stop in combinations(range(len(bigrams) + 1), 2)
    )
    scores = (
        2
        * len(span & template_bigrams)
        / (max(len(span), len(template_bigrams)) + len(template_bigrams))
        for span in spans
    )
    return max([dice(text, template), *scores])


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng, texts = random.Random(0), []
    templates = [(f"L{n:02}", generate_random_text(n, 1 + n)) for n in range(20)] + [
        ("L99", generate_random_text(9, 10))
    ]
    for n in range(400):
        words = [
            word for word in rng.choice(templates)[1].split() if rng.random() < 0.9
        ]
        extra_words = generate_random_text(n + 50, rng.randint(0, 6)).split()
        texts.append(" ".join(words[rng.randint(0, 3) :] + extra_words))
    results = collect_by_id(
        scan_licenses(documents(spark, texts), templates, threshold)
    )
    for n, text in enumerate(texts):
        neg_score, name = min(
            (-max_dice_coefficient(text, template), name)
            for name, template in templates
        )
        expected = (name, -neg_score) if -neg_score >= threshold else (None, None)
        assert (results[n].license, results[n].dice) == expected
    assert any(row.license for row in results.values())


def test_each_template_matches_its_own_license(spark):
    result_df = scan_licenses(documents(spark, (text for _, text in TEMPLATES)))
    assert collect_sorted_rows(result_df, "doc_id", "license", "dice") == [
        (n, name, 1.0) for n, (name, _) in enumerate(TEMPLATES)
    ]
    assert_no_python_udfs(result_df)


def test_detects_embedded_notices_without_matching_edge_case_rows(spark):
    mit_header = "\n".join(
        f"# {line.strip()}" for line in dict(TEMPLATES[::-1])["MIT"].splitlines()
    )
    gpl_notice = (
        "This work is LICENCED under the GNU General Public Licence (version 2)"
    )
    two_notices = "Licensed under CC BY-NC 4.0. Released under the MIT License."
    cases = [
        (
            0,
            f"# Copyright Nobody\n#\n{mit_header}\n#\nimport os\n{generate_random_text(1, 200)}",
            ["MIT"],
        ),
        (1, f"{generate_random_text(2, 50_000)}\n{gpl_notice}\nlast line", ["GPL-2.0"]),
        (2, f"{generate_random_text(3, 30)}. {two_notices}", ["CC-BY-NC-4.0", "MIT"]),
        (3, "The general public has a license to complain, and all rights.", []),
        (4, None, []),
        (5, "", []),
        (5, "", []),
        (None, "reserved", []),
    ]
    ids, texts, _ = zip(*cases)
    docs_df = documents(spark, texts, ids)
    assert collect_sorted_rows(scan_licenses(docs_df), "doc_id", "licenses") == [
        (n, names) for n, _, names in cases
    ]
    assert scan_licenses(docs_df, templates=[]).filter("license IS NOT NULL").isEmpty()
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_detects_multi_paragraph_license_in_long_document(spark):
    # Synthetic source files with a license embedded in random text.
    def make_source_file(license_text):
        header = re.sub(r"\s+(?=\d\. |THIS SOFTWARE IS)", "\n\n", license_text).replace(
            "\n", "\n# "
        )
        return f"{generate_random_text(1, 300)}\n\n# {header}\n\n{generate_random_text(2, 3000)}"

    bsd2, bsd3 = (dict(TEMPLATES[::-1])[f"BSD-{n}-Clause"] for n in (2, 3))
    truncated_bsd2 = bsd2[: bsd2.index(" HOWEVER CAUSED")]
    bsd3_with_notice = bsd3.replace("3. Neither", "All rights reserved. 3. Neither")
    cases = [
        (make_source_file(bsd2), ["BSD-2-Clause"]),
        (make_source_file(bsd3), ["BSD-3-Clause"]),
        (make_source_file(truncated_bsd2), ["BSD-2-Clause"]),
        (truncated_bsd2, ["BSD-2-Clause"]),
        (make_source_file(f"{bsd2}\n\n{bsd3}"), ["BSD-2-Clause", "BSD-3-Clause"]),
        (
            make_source_file(bsd3_with_notice),
            ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ),
    ]
    results = collect_by_id(
        scan_licenses(documents(spark, (text for text, _ in cases)))
    )
    assert [results[n].licenses for n in range(len(cases))] == [
        names for _, names in cases
    ]
    assert results[0].dice == results[1].dice == 1
    assert results[2].dice == results[3].dice < 1


def test_detects_inline_notice_without_matching_similar_licenses(spark):
    # The notices are synthetic.
    gpl = "licensed under the GNU General Public License, version 3"
    cases = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        (
            f"{generate_random_text(1, 40)} {gpl} {generate_random_text(2, 40)}",
            ["GPL-3.0"],
        ),
        (
            f"The tool is {gpl} and its manual released under CC BY 4.0",
            ["CC-BY-4.0", "GPL-3.0"],
        ),
        ("it is released under the ISC License " * 5000, ["ISC"]),
        ("SPDX-License-Identifier: Zlib", []),
        ("Distributed under the terms of the agreement that both sides signed.", []),
    ]
    results = collect_by_id(
        scan_licenses(documents(spark, (text for text, _ in cases)))
    )
    assert [results[n].licenses for n in range(len(cases))] == [
        names for _, names in cases
    ]
    assert all(row.dice == 1 for row in results.values() if row.licenses)
