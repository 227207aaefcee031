import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, expr

from pollscope.llm import syncmers
from pollscope.llm.succession import (
    partition_with_lookahead,
    lead_value,
    drop_lookahead_rows,
)
from pollscope.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, column, make_docs
from tests.support import get_physical_plan, collect_sorted_tuples


def generate_random_text(seed, word_count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdé😀", k=4)) for _ in range(word_count))


def find_closed_syncmers(text, scheme):
    def hash_smer(smer):
        state = 42
        for symbol in smer:
            state = xxhash.xxh64_intdigest(symbol.encode(), state)
        return state ^ 2**63

    symbols = re.findall(scheme.symbol, text or "", re.ASCII)
    k = scheme.k
    s = scheme.s
    smer_hashes = [hash_smer(symbols[i : i + s]) for i in range(len(symbols) - s + 1)]
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(symbols) - k + 1)]
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ] or [0]


@pytest.mark.parametrize("scheme", [syncmers.WORD_SCHEME, syncmers.CHARACTER_SCHEME])
def test_anchors_match_closed_syncmers(spark, scheme):
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 30,
        *(generate_random_text(size, size) for size in range(12)),
        generate_random_text(0, 20_000),
    ]
    fingerprints_df = syncmers.with_fingerprints(make_docs(spark, texts), scheme=scheme)
    actual = column(
        fingerprints_df.withColumn("positions", col("anchors.position")), "positions"
    )
    assert actual == [find_closed_syncmers(text, scheme) for text in texts]
    assert np.diff(actual[-1]).max() <= scheme.k - scheme.s
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprints_df))


def test_shared_passage_is_matched_at_different_offsets(spark):
    passage = generate_random_text(1, 60)
    rows = [
        (
            f"{generate_random_text(2, 10)} {passage} {generate_random_text(3, 30)}",
            f"{generate_random_text(4, 45)}\n{passage.replace(' ', '  ')}",
        )
    ]
    anchor_cols = [syncmers.anchors(col(name)) for name in "ab"]
    matches = (
        create_local_dataframe(spark, rows, "a string, b string")
        .select(syncmers.matched_positions(*anchor_cols))
        .first()[0]
    )
    expected = find_closed_syncmers(passage, syncmers.WORD_SCHEME)[:-1]
    assert list(map(tuple, matches)) == [
        (position + 10, position + 45) for position in expected
    ]


def test_similarity_reflects_text_overlap(spark):
    text = generate_random_text(1, 900)
    edited_text = f"{generate_random_text(1, 600)} {generate_random_text(2, 300)}"
    rows = [(3, text, edited_text), (2, text, None), (1, None, ""), (0, "a b", "a c")]
    comparison_df = syncmers.compare_edits(
        partition_with_lookahead(
            create_local_dataframe(
                spark, rows, "doc_id int, text string, edited_text string"
            )
        )
    )
    actual = collect_sorted_tuples(
        comparison_df,
        "doc_id",
        "near_edited",
        "near_next",
        expr("fingerprint = edited_fingerprint"),
    )
    assert actual == [
        (0, 0, 0, False),
        (1, 1, 0, True),
        (2, 0, 0, False),
        (3, pytest.approx(0.5, abs=0.03), 1, False),
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_lead_value_returns_next_lower_id_and_wraps_around(wide_spark, count):
    ids = sorted(
        [2**63 - 1, -5, *random.Random(0).sample(range(10**6), 498)][:count],
        reverse=True,
    )
    docs = create_local_dataframe(
        wide_spark,
        [(doc_id, str(doc_id)) for doc_id in ids],
        "doc_id bigint, text string",
    )
    result_df = drop_lookahead_rows(
        partition_with_lookahead(docs).withColumn("next_id", lead_value("doc_id"))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "next_id") == sorted(
        zip(ids, ids[1:] + ids[:1], strict=True)
    )
