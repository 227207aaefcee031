import re

import corpus_pipeline
from pollscope.llm.piece_codec import decode_ids
from tests.llm.support import collect_sorted_by_id


def test_pipeline_deduplicates_redacts_mixes_and_encodes(
    spark, source_dir, documents, pieces
):
    actual = collect_sorted_by_id(
        decode_ids(corpus_pipeline.run(spark, source_dir), pieces)
    )
    assert actual.has_parity.all() and actual.round_trips.all()
    assert set(actual.index.value_counts()) == {1, 2}

    decoded_texts = actual.decoded.groupby("doc_id").first()
    original_texts = documents.text[decoded_texts.index]
    assert (
        0.8 * len(documents) < len(decoded_texts)
        and not documents.text.duplicated()[decoded_texts.index].any()
    )

    had_secret = original_texts.str.contains(
        r'token = "\w{6}|[0-9a-f]{24}', flags=re.IGNORECASE
    )
    assert had_secret.any() and list(decoded_texts != original_texts) == list(
        had_secret
    )
    assert not decoded_texts.str.contains("[0-9a-f]{24}").any()
