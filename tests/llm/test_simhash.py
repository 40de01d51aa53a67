from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
import regex
from xxhash import xxh64_intdigest

from termwise.llm import queries, simhash
from termwise.llm.components import connected_components
from termwise.llm.simhash import (
    cell_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from termwise.session import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_table,
    to_sorted_tuples,
    with_conflicting_columns,
)

MASK_64_BITS = (1 << 64) - 1


def reference_simhash(text):
    words = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [f"{xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(fingerprints, labels):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & MASK_64_BITS).bit_count() <= 4
    ]
    labels = list(labels)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(
                label for label in (labels[a], labels[b]) if label is not None
            )
    return labels


def signed(value):
    return value - (value >> 63 << 64)


def test_report_matches_brute_force(spark, small_sample):
    docs = read_sample_table(small_sample)
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        reference_connected_components(fingerprints, ids),
    )
    assert to_sorted_tuples(
        queries.near_duplicates(spark, small_sample)
    ) == to_sorted_tuples(expected)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *edge_case_rows(),
        (20, generate_text(4, 70_000) + " and more"),
        (21, "Two WORDS"),
        (22, "two\twords"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    expected = zip(
        ids,
        map(signed, fingerprints),
        reference_connected_components(fingerprints, ids),
    )
    assert to_sorted_tuples(near_duplicate_groups(docs_df)) == to_sorted_tuples(
        expected
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df.select("doc_id")) == to_sorted_tuples(
        (doc_id,) for doc_id in (1, 4, 5, -6, 7, 21, None, None)
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_components_match_brute_force_for_chains_and_skewed_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_TILE_SIDE", 16)
    rng = Random(0)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    chain = [rng.getrandbits(64)]
    center = rng.getrandbits(64)
    for step in range(24):
        chain.append(flip_random_bits(chain[-1], 5 if step == 12 else 4))
    cluster = [flip_random_bits(center, rng.randint(1, 6)) for _ in range(300)]
    fingerprints = sorted(
        {
            signed(fp)
            for fp in [*chain, *cluster, *(rng.getrandbits(64) for _ in range(200))]
        }
    )
    edges_df = find_near_duplicate_edges(
        create_local_df(spark, [(fp,) for fp in fingerprints], "fingerprint long"), 4
    )
    expected = [
        pair
        for pair in zip(
            fingerprints, reference_connected_components(fingerprints, fingerprints)
        )
        if pair[0] != pair[1]
    ]
    assert to_sorted_tuples(connected_components(edges_df)) == to_sorted_tuples(
        expected
    )


def test_large_component_is_compared_only_with_isolated_nodes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_TILE_SIDE", 16)
    connected_nodes = range(1600)
    isolated_nodes = range(1600, 1620)
    members_df = create_local_df(
        spark,
        [(node, 0) for node in [*connected_nodes, *isolated_nodes]],
        "fingerprint long, cell long",
    )
    roots_df = create_local_df(
        spark, [(node, 0) for node in connected_nodes[1:]], "node long, root long"
    )
    rows = simhash.build_cross_part_tiles(members_df, roots_df).collect()
    tiles_by_node = defaultdict(set)
    for tile, node in rows:
        tiles_by_node[node].add(tile)
    assert all(
        tiles_by_node[isolated] & tiles_by_node[other]
        for isolated in isolated_nodes
        for other in [*connected_nodes, *isolated_nodes]
    )
    assert len(rows) < 4 * len(connected_nodes)


@pytest.mark.parametrize("count", [0, 10**7, 10**9, 10**11])
def test_fingerprints_at_hamming_distance_four_share_a_cell(count):
    masks, rng = cell_masks(count, 4), Random(count)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
    assert (
        count >> min((mask & MASK_64_BITS).bit_count() for mask in masks)
        <= 2 * simhash.TYPICAL_CELL_SIZE
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
