import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pollscope.llm import queries
from pollscope.llm.components import find_connected_components
from pollscope.llm.corpus import WORD_PATTERN
from pollscope.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_pairs,
    near_duplicate_groups,
)
from pollscope.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, column, make_docs
from tests.support import collect_sorted_tuples


def plain_simhash(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def lowest_reachable(nodes, edges):
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b", "A\tB", "a b c d", "same words again " * 70_000]
    actual = column(near_duplicate_groups(make_docs(spark, texts)), "fingerprint")
    assert [fingerprint % 2**64 for fingerprint in actual] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    "distance, bucket_size", [(0, 256), (2, 256), (2, 12), (3, 40), (5, 256)]
)
def test_finds_all_near_duplicate_pairs_even_in_oversized_buckets(
    wide_spark, distance, bucket_size
):
    rng = random.Random(distance)

    def flip_random_bits(centre, bit_positions):
        return centre ^ sum(
            1 << bit for bit in rng.sample(bit_positions, rng.randrange(5))
        )

    centres = [rng.getrandbits(64) for _ in range(30)]
    unsigned = {flip_random_bits(centre, range(64)) for centre in centres * 8}
    unsigned |= {flip_random_bits(centres[0], range(20, 38)) for _ in range(200)}
    signed = sorted(fingerprint - 2**63 for fingerprint in unsigned)
    expected = {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    pairs_df = find_near_duplicate_pairs(
        create_local_dataframe(wide_spark, zip(signed), "bits bigint"),
        distance,
        bucket_size,
    )
    assert {tuple(sorted(pair)) for pair in pairs_df.distinct().collect()} == expected


def test_connected_components_on_long_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-400, 0), 400)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 300)), (7, 7)]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    expected = lowest_reachable({node for edge in edges for node in edge}, edges)
    roots_df = find_connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6
    assert collect_sorted_tuples(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_sample_corpus_groups_match_brute_force(spark, source_dir, documents):
    fingerprints = documents.text.map(plain_simhash).to_dict()
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    actual = collect_sorted_by_id(queries.simhash_groups(spark, source_dir))
    assert actual.fingerprint.to_dict() == {
        doc_id: f"{value:016x}" for doc_id, value in fingerprints.items()
    }
    assert actual.component_id.to_dict() == lowest_reachable(fingerprints, edges)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = " ".join(f"word{i}" for i in range(4_000))
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        *[(3, "own text")] * 2,
        (None, "no id"),
        (None, "NO ID"),
    ]
    deduplicated = collect_sorted_tuples(
        drop_near_duplicates(
            create_local_dataframe(spark, rows, "doc_id bigint, text string")
        )
    )
    assert [(doc_id, text.lower()[-8:]) for doc_id, text in deduplicated] == [
        (None, "no id"),
        (3, "own text"),
        (3, "999 more"),
    ]
