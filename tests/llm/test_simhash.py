import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from cytotally.llm.components import connected_components
from cytotally.llm.jobs import group_near_duplicates
from cytotally.llm.pigeonhole import (
    allocate_thresholds,
    unpack_bits,
    group_bits,
    plan_probes,
    compute_distance_distribution,
)
from cytotally.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from cytotally.sources.local import create_local_df
from tests.llm.support import (
    collect_dicts,
    documents,
    keeps_clashing_columns,
    make_edge_case_documents,
    with_clashing_columns,
    split_words,
)
from tests.support.datasets import read_rows


def reference_simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(edges):
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return components


def all_near_pairs(codes, max_distance):
    return [
        (a, b)
        for a, b in product(codes, repeat=2)
        if ((codes[a] ^ codes[b]) % 2**64).bit_count() <= max_distance
    ]


def make_skewed_codes():
    """Generate random codes and near-duplicate chains, skewed so that a third of the codes share 40 bits."""
    rng = random.Random(3)
    codes = [rng.getrandbits(64) for _ in range(300)] + [
        rng.getrandbits(24) << 20 for _ in range(500)
    ]
    for _ in range(700):
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted({code - 2**63 for code in codes})


@pytest.mark.parametrize(
    "distance, num_partitions", [(3, None), (3, 2), (4, 3), (1, 5)]
)
def test_hamming_edges_give_same_components_as_all_pairs(
    spark, distance, num_partitions
):
    codes = make_skewed_codes()
    codes_df = create_local_df(spark, [(code,) for code in codes], "code long")
    edges = find_hamming_edges(
        codes_df, distance, num_partitions, tile_codes=16
    ).collect()
    pairs = all_near_pairs(dict(zip(codes, codes)), distance)
    assert reference_components(edges) == reference_components(
        (a, b) for a, b in pairs if a != b
    )


def test_threshold_allocation_skips_skewed_partition(spark):
    rng = np.random.default_rng(0)
    codes = rng.integers(-(2**63), 2**63, 6000)
    codes[:3000] &= ~0x1111_1111_1111_1111
    plan = plan_probes(
        create_local_df(spark, [(int(code),) for code in codes], "code long"), 3
    )
    thresholds = allocate_thresholds(plan.costs(unpack_bits(codes)))
    assert sorted(plan.partitions[0]) == list(range(0, 64, 4))
    assert (thresholds.sum(axis=0) == 0).all() and (thresholds[0, :3000] == -1).all()
    assert (thresholds[:, 3000:] == 0).mean() > 0.99


def test_threshold_allocation_minimises_cost():
    costs = np.random.default_rng(1).random((3, 5, 40)).cumsum(axis=1)
    valid_allocations = [
        units for units in product(range(5), repeat=3) if sum(units) == 4
    ]
    for code_index, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda units: costs[range(3), units, code_index].sum(),
        )


def test_distance_distribution_matches_brute_force_and_partitions_cover_all_bits():
    frequencies = np.random.default_rng(2).random(32)
    distances = np.bitwise_count(np.arange(32)[:, None] ^ np.arange(32))
    assert compute_distance_distribution(frequencies, 3) == pytest.approx(
        np.stack([(distances == d) @ frequencies for d in range(4)]), rel=1e-5
    )
    assert sorted(np.concatenate(group_bits(np.zeros((64, 64)), 3))) == list(range(64))


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(5, 4), (5, 4), (-7, -7)]
    )
    labelled_nodes = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    components = {
        frozenset(node for node, node_label in labelled_nodes if node_label == label)
        for _, label in labelled_nodes
    }
    assert len(labelled_nodes) == 361 and components == {
        frozenset(range(61)),
        frozenset(range(1000, 1300)),
    }


def test_job_matches_brute_force(spark, corpus_dir):
    codes = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(corpus_dir, "documents")
    }
    components = reference_components(all_near_pairs(codes, 3))
    expected = sorted(
        (doc_id, f"{code:016x}", min(components[doc_id]))
        for doc_id, code in codes.items()
    )
    assert (
        sorted(map(tuple, group_near_duplicates(spark, corpus_dir).collect()))
        == expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_documents()))
    canonical_ids = {10: 0, 20: 0, 202: 201}
    expected = [
        (
            r["doc_id"],
            reference_simhash(r["text"]),
            canonical_ids.get(r["doc_id"], r["doc_id"]),
        )
        for r in make_edge_case_documents()
    ]
    actual = [
        (doc_id, code % 2**64, canonical_id)
        for doc_id, code, canonical_id in near_duplicate_groups(docs).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    deduplicated = collect_dicts(drop_near_duplicates(docs.union(docs)))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        row[0] for row in expected if row[0] not in canonical_ids
    )
    assert keeps_clashing_columns(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
