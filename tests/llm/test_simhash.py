import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    random_text,
    make_docs_df,
    lower,
    count_rows_by,
    words,
)
from thinfile.llm import golay
from thinfile.llm.components import connected_components
from thinfile.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
    near_duplicates,
)
from thinfile.sources.tables import create_local_dataframe


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in components.items()}


def find_pairs_within_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    near_duplicate_docs = [
        Doc(n, random_text(n % 4, 900) + " " + random_text(100 + n, n % 9))
        for n in range(60)
    ]
    return (
        near_duplicate_docs
        + [Doc(200 + n, random_text(200 + n)) for n in range(20)]
        + EDGE_CASE_DOCS
    )


@pytest.fixture(scope="module")
def groups(docs) -> list[list[tuple[Doc, int]]]:
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    roots = reference_components(
        fingerprints, find_pairs_within_distance(set(fingerprints))
    )
    assert len(set(roots.values())) < len(roots) - 10
    members = defaultdict(list)
    for doc, fingerprint in zip(docs, fingerprints):
        members[roots[fingerprint]].append((doc, fingerprint))
    return list(members.values())


def smallest_id(group):
    return min((doc.doc_id for doc, _ in group if doc.doc_id is not None), default=None)


def test_fingerprints_within_hamming_distance_three_share_a_fuzzy_key():
    bits = [1 << bit for bit in range(64)]
    flip_masks = np.array(
        [sum(subset) for n in range(4) for subset in combinations(bits, n)], np.uint64
    )
    for fingerprint in [
        0,
        2**64 - 1,
        *(random.Random(seed).getrandbits(64) for seed in range(4)),
    ]:
        input_indices, keys = golay.compute_fuzzy_keys(
            flip_masks ^ np.uint64(fingerprint)
        )
        assert len(set(input_indices[np.isin(keys, keys[input_indices == 0])])) == len(
            flip_masks
        )


def test_segment_has_one_or_six_nearby_codewords():
    input_indices, codeword_indices = golay.find_nearby_codewords(
        np.arange(0, 2**23, 101)
    )
    assert set(np.bincount(input_indices)) == {1, 6}
    assert set(codeword_indices) == set(range(4096))


def test_groups_match_brute_force(spark, rough_cluster, docs, groups):
    expected = Counter(
        (doc.doc_id, to_signed_int64(fingerprint), smallest_id(group))
        for group in groups
        for doc, fingerprint in group
    )
    actual_df = find_near_duplicate_groups(make_docs_df(spark, docs))
    assert count_rows_by(actual_df, "doc_id", "fingerprint", "component_id") == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark, docs, groups):
    deduped_rows = drop_near_duplicates(make_docs_df(spark, docs)).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        map(smallest_id, groups)
    )
    assert_extra_columns_preserved(deduped_rows)


@pytest.mark.parametrize("distance, bucket_limit", [(3, 4096), (3, 5), (1, 5)])
def test_oversized_buckets_preserve_dense_cluster_connectivity(
    spark, distance, bucket_limit
):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(400)
    )
    fingerprints = {to_signed_int64(base_fingerprint ^ mask) for mask in flip_masks}
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    edges = build_similarity_edges(
        fingerprints_df, distance, bucket_limit=bucket_limit
    ).collect()
    expected = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert reference_components(fingerprints, edges) == expected


def test_components_span_long_paths_and_hubs_across_tasks(spark):
    path = random.Random(2).sample(range(1000), 60)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(4980, 5020)),
        (7000, 7000),
    ]
    roots_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), links_per_task=40
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(roots_df.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()


def test_query_formats_fingerprints_as_unsigned_hex(spark, small_data):
    text_by_id = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    expected = {
        doc_id: f"{reference_fingerprint(text):016x}"
        for doc_id, text in text_by_id.items()
    }
    assert (
        dict(near_duplicates(spark, small_data)["doc_id", "fingerprint"].collect())
        == expected
    )
