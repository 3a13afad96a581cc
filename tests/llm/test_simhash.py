"""Test SimHash fingerprints and connected components against brute-force reference implementations."""

import random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import sort_rows, frame, odd_rows, prose, split_text_words
from viewtally.llm import simhash
from viewtally.workspace import ScratchSpace

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    words = [word.lower() for word in split_text_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def test_components_match_brute_force(spark):
    base_words = prose(8, 900).split(" ")
    variants = [
        (n, " ".join([*base_words[: n * 9], "changed", *base_words[n * 9 + n % 7 :]]))
        for n in range(1, 60)
    ]
    rows = [
        *odd_rows(),
        *variants,
        (70, prose(3, 90).replace("b", "B").replace(" ", " \n")),
    ]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = groups(fingerprints, find_pairs_within_distance(set(fingerprints), 3))
    assert max(map(len, components.values())) > 10

    def get_min_doc_id(fp):
        ids = [
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if other_fp in components[fp] and row[0] is not None
        ]
        return min(ids, default=None)

    actual = (
        simhash.find_near_duplicates(frame(spark, rows))
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    expected = [(row[0], fp, get_min_doc_id(fp)) for row, fp in zip(rows, fingerprints)]
    assert sort_rows(
        (doc_id, fp & UINT64_MASK, component_id) for doc_id, fp, component_id in actual
    ) == sort_rows(expected)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_edges_preserve_components_in_dense_and_sparse_clusters(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for cluster in range(60):
        centre, flippable_bits = rng.getrandbits(64), rng.sample(
            range(64), 12 if cluster == 0 else 64
        )
        for _ in range(150 if cluster == 0 else 5):
            flipped = centre ^ sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4))
            )
            fingerprints.add(flipped - (flipped >> 63 << 64))
    with ScratchSpace(spark) as scratch:
        fingerprints_df = spark.createDataFrame(
            [(fp,) for fp in fingerprints], "fingerprint long"
        )
        edges = simhash.build_fingerprint_edges(
            fingerprints_df, scratch, distance, block_size=4
        ).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = prose(9, 200)
    duplicates = [(5, text, "z"), (5, text, "y"), (6, text, "x"), (None, text, "x")]
    rows = [*duplicates, (None, prose(1, 50), "x"), (8, None, "x")]
    deduplicated_df = simhash.drop_near_duplicates(frame(spark, rows))
    assert deduplicated_df.columns == frame(spark, rows).columns
    assert sort_rows(deduplicated_df.select("doc_id", "source")) == sort_rows(
        [(5, "y"), (None, "x"), (8, "x")]
    )
