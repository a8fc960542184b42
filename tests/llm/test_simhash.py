"""Tests for SimHash fingerprints, the Hamming-distance range join and connected components."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spokework.llm import simhash
from spokework.llm.components import connected_components
from tests.llm.support import documents, generate_random_text, table
from tests.support import collect_sorted_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text, shingle_size=4):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def classes(edges):
    """Return the connected components of an edge list as a set of frozensets."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference_implementation(spark, size):
    texts = ["", " \t\r\n", "One", "É A\x0bb\x0cC\x1cd e", "a b c d e"]
    texts += ["x " * 70_000, generate_random_text(1, 40_000)]
    docs_df = documents(spark, texts).coalesce(1)
    fingerprints_df = docs_df.select("doc_id", simhash.fingerprint(F.col("text"), size))
    assert collect_sorted_rows(fingerprints_df) == [
        (doc_id, to_signed_int64(reference_simhash(text, size)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "distance, tile_points", [(4, 1024), (4, 5), (1, 1024), (7, 1024)]
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, distance, tile_points
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_center in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(rng.choice([2, 2, 30])):
            flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
            fingerprints.add(
                to_signed_int64(cluster_center ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = table(spark, "fingerprint long", zip(fingerprints))
    edges = simhash.build_similarity_edges(
        fingerprints_df, distance, tile_points
    ).collect()
    assert classes(edges) == classes(find_near_duplicate_pairs(fingerprints, distance))


@pytest.mark.parametrize("points", [0, 10**6, 10**8, 10**11])
def test_any_four_segments_are_excluded_by_at_least_one_grid_mask(points):
    masks = simhash._build_grid_masks(points, 4)
    for segments in combinations(range(0, 32, 1 if points < 10**8 else 2), 4):
        assert not (
            masks & to_signed_int64(sum(3 << 2 * segment for segment in segments))
        ).all()


def test_connected_components_resolves_chain_and_star_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 200)]
        + [(900, 901)] * 2
    )
    node_ids = list(range(-200, 1000))
    random.Random(0).shuffle(node_ids)
    edges = [(node_ids[a], node_ids[b]) for a, b in edges]
    edges_df = table(spark, "a long, b long", edges)
    actual = connected_components(edges_df, edges_per_task=100).collect()
    assert len(actual) == len({row.node for row in actual})
    assert len({row.component for row in actual}) == 3 and classes(actual) == classes(
        edges
    )


def test_near_duplicates_are_grouped_and_deduplicated_to_min_doc_id(spark):
    base_text = generate_random_text(1, 3000)
    other_text = generate_random_text(2, 50)
    texts = [
        base_text + " end",
        base_text.upper().replace("É", "é"),
        other_text,
        other_text,
        None,
        " ",
        base_text,
        "alone",
    ]
    docs_df = documents(spark, texts, [7, 3, 5, 5, 8, 9, None, 1])
    assert reference_simhash(base_text + " end") != reference_simhash(other_text)
    assert collect_sorted_rows(
        simhash.find_near_duplicates(docs_df), "doc_id", "component_id"
    ) == [
        (1, 1),
        (3, 3),
        (5, 5),
        (5, 5),
        (7, 3),
        (8, 8),
        (9, 8),
        (None, 3),
    ]
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (1,),
        (3,),
        (5,),
        (5,),
        (8,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
