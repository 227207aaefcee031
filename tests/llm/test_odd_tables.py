"""Test every operator and stage on nulls, duplicate rows, a very long text, column name collisions and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from pollscope.llm.html_text import with_page_text
from pollscope.llm.language_id import fit_language_tagger, with_languages
from pollscope.llm.lm_scoring import score_documents
from pollscope.llm.mixing import plan_mix
from pollscope.llm.piece_codec import encode_texts
from pollscope.llm.secret_scan import with_secrets
from pollscope.llm.simhash import near_duplicate_groups
from pollscope.llm.succession import partition_with_lookahead
from pollscope.llm.syncmers import compare_edits
from pollscope.llm.token_counts import with_token_counts
from pollscope.session import create_local_dataframe

TEXT = "the same few words in a row"
ROWS = [
    *[(1, TEXT, "en", "a", 27)] * 2,
    (1, "another text under the same id", "en", "a", 30),
    (None, "this one has no id", "en", "a", 18),
    (2, None, "en", "a", 0),
    (3, "", "en", "b", 0),
    (4, "and this one has nothing else", None, None, None),
    (None, None, None, None, None),
    (5, " ".join(f"the word{i % 977}" for i in range(100_000)), "en", "b", 0),
]
COLLIDING_COLUMN_NAMES = (
    "id key size count score ids secrets fingerprint position shard n_tokens title held_out word seeds _run a.b"
).split()

# Maps each operator name to (transform, expected row count).
OPERATORS = {
    "mix": (lambda docs, _: plan_mix(docs, [1], 2, 2).documents(), 12),
    "pages": (lambda docs, _: with_page_text(docs, "text"), 9),
    "secrets": (lambda docs, _: with_secrets(docs), 9),
    "pieces": (encode_texts, 9),
    "languages": (lambda docs, _: with_languages(docs, fit_language_tagger(docs)), 9),
    "counts": (with_token_counts, 9),
    "syncmers": (
        lambda docs, _: compare_edits(
            partition_with_lookahead(docs.withColumn("edited_text", col("lang")))
        ),
        9,
    ),
    "simhash": (lambda docs, _: near_duplicate_groups(docs), 9),
    "scores": (
        lambda docs, pieces: score_documents(docs, pieces, col("doc_id") == 4),
        9,
    ),
}
STAGES = {
    name: (
        lambda docs, _, stage=stage: stage(docs.sparkSession, docs, ""),
        expected_count,
    )
    for (name, stage), expected_count in zip(
        corpus_pipeline.STAGES, [6, 6, 9, 11, 9], strict=True
    )
}
STEPS = OPERATORS | STAGES


@pytest.fixture(scope="module")
def docs(spark):
    df = create_local_dataframe(
        spark,
        ROWS,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return df.select(
        "*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    ).repartition(2)


@pytest.fixture(scope="module")
def outcomes(docs, pieces):
    """Run the steps concurrently on edge-case and empty inputs, and yield their futures keyed by step name."""

    def run_step(step):
        return (
            step(docs, pieces).toArrow(),
            step(docs.filter("doc_id < 0"), pieces).toArrow(),
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_step, step) for name, (step, _) in STEPS.items()}


@pytest.mark.parametrize("name", STEPS)
def test_step_handles_edge_cases_and_empty_input(docs, outcomes, name):
    result, empty_result = outcomes[name].result()
    assert (len(result), len(empty_result)) == (STEPS[name][1], 0)
    assert (
        result.column_names
        == empty_result.column_names
        == list(dict.fromkeys(result.column_names))
    )
    null_counts = {
        added_col: result[added_col].null_count
        for added_col in set(result.column_names) - {*docs.columns, "edited_text"}
    }
    # One component contains only a row with a null id, so its component_id is null.
    assert null_counts == {
        added_col: int(added_col == "component_id") for added_col in null_counts
    }
    if name in list(STAGES)[:-1]:
        assert result.column_names == docs.columns
        assert all(
            set(result[extra_col].to_pylist()) == {"extra"}
            for extra_col in COLLIDING_COLUMN_NAMES
        )
