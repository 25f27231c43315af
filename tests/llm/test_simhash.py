from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from brookmill.llm import plans
from brookmill.llm.pigeonhole import (
    BitPartition,
    ProbePlan,
    compute_bit_moments,
    group_bits,
    find_hamming_pairs,
)
from brookmill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from brookmill.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_id_text_pairs,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows

NEAR_DUPLICATES = [
    (100 + n, f"{generate_text(400, seed=1)} {generate_text(n % 40, seed=2)}")
    for n in range(120)
]


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's ID, its fingerprint and the minimum ID in its near-duplicate group."""
    fingerprints, groups = [simhash(text) for _, text in rows], []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    min_ids = {}
    for group in groups:
        doc_ids = (
            doc_id
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
            if fingerprint in group and doc_id is not None
        )
        min_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, min_ids[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def generate_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate random fingerprints, near duplicates, one dense cluster and many that share their upper 32 bits."""
    rng = np.random.default_rng(seed)
    fingerprints = rng.integers(0, 1 << 64, 600, np.uint64)
    noise = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(40, 64, (4, 900), np.uint64)
    )
    near_duplicates = fingerprints[:300] ^ (1 << 40 | 1)
    return np.unique(
        np.concatenate(
            [fingerprints, near_duplicates, fingerprints[0] ^ noise, fingerprints >> 32]
        )
    )


def test_plan_matches_brute_force(spark, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force_groups(
            list(corpus.texts().items())
        )
    ]
    assert_rows(plans.near_duplicates(spark, corpus.path), expected)


def test_groups_match_brute_force_on_edge_cases_and_transitive_duplicates(documents):
    groups = near_duplicate_groups(
        with_clashing_columns(documents(EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES))
    ).collect()
    unsigned_groups = Counter(
        (doc_id, fingerprint % (1 << 64), min_id)
        for doc_id, fingerprint, min_id in groups
    )
    assert unsigned_groups == Counter(
        brute_force_groups(EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES)
    )


def test_deduplication_keeps_one_row_per_group(documents):
    rows = EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES
    docs_df = with_clashing_columns(documents(rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row
        for row, (*_, min_id) in zip(rows, brute_force_groups(rows))
        if row[0] == min_id
    }
    assert Counter(collect_id_text_pairs(deduplicated_df)) == Counter(expected)


@pytest.mark.parametrize(
    ("distance", "partitions"), [(0, None), (2, None), (2, 2), (2, 5), (3, None)]
)
def test_hamming_pairs_match_brute_force(spark, distance, partitions):
    fingerprints = generate_clustered_fingerprints(distance)
    signed = fingerprints.view(np.int64)
    pair_mask = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance) & (
        signed[:, None] > signed
    )
    fingerprints_df = create_literal_df(
        spark, zip(signed.tolist()), "fingerprint bigint"
    )
    pairs_df = find_hamming_pairs(
        fingerprints_df, distance, partitions, bucket_rows=40
    ).distinct()
    assert_rows(
        pairs_df,
        list(zip(*(signed[indices].tolist() for indices in np.nonzero(pair_mask)))),
    )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 7))
    fingerprints = rng.integers(0, 1 << 64, 4000, np.uint64) & ~np.uint64(
        correlated_mask
    )
    fingerprints[::2] |= np.uint64(correlated_mask)
    partitions = group_bits(compute_bit_moments(fingerprints), 3)
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )
    assert any(set(range(0, 64, 7)) <= set(partition.bits) for partition in partitions)


def test_probe_plan_skips_skewed_bucket_and_salts_its_entries():
    fingerprints = np.random.default_rng(0).integers(0, 1 << 64, 6000, np.uint64)
    fingerprints[:2000] <<= np.uint64(21)
    partitions = [
        BitPartition(tuple(range(start, end)))
        for start, end in ((0, 21), (21, 42), (42, 64))
    ]
    counts = np.array(
        [
            np.bincount(partition.cells(fingerprints), minlength=1 << 16)
            for partition in partitions
        ]
    )
    plan = ProbePlan(partitions, counts, max_distance=2, bucket_rows=256)
    thresholds = [tuple(column) for column in plan.thresholds(fingerprints).T]
    assert set(thresholds) <= {
        candidate
        for candidate in product(range(-1, 3), repeat=3)
        if sum(candidate) == 0
    }
    assert (
        set(thresholds[:2000]) == {(-1, 1, 0)}
        and thresholds[2000:].count((0, 0, 0)) > 3990
    )
    assert (
        max(
            Counter(
                next(plan.entries(fingerprints[:2000]))["salt"].to_pylist()
            ).values()
        )
        < 350
    )
