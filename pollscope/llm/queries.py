"""Corpus-level queries that run each operator with its production parameters."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from pollscope.llm.corpus import in_fold, read_table
from pollscope.llm.html_text import with_page_text
from pollscope.llm.language_id import fit_language_tagger, with_languages
from pollscope.llm.lm_scoring import score_documents
from pollscope.llm.mixing import plan_mix
from pollscope.llm.multi_index import build_multi_index
from pollscope.llm.piece_codec import encode_texts
from pollscope.llm.piece_model import PieceModel
from pollscope.llm.secret_scan import BASE_RULES, FORMAT_RULES, with_secrets
from pollscope.llm.simhash import near_duplicate_groups
from pollscope.llm.token_counts import with_token_counts
from pollscope.operators.joins import broadcast_if_small, join_null_safe

# The mix is 1.5 times the corpus size, with at most two epochs per source.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def nearest_neighbours(
    spark: SparkSession, corpus_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for vector ids divisible by ``query_stride``."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return build_multi_index(embeddings).search(
        embeddings.filter(col("vec_id") % query_stride == 0), k
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the number of words sampled from it."""
    mix = plan_mix(
        read_table(spark, corpus_dir, "documents"),
        MIX_WEIGHTS,
        MIX_SHARE,
        MIX_MAX_EPOCHS,
    )
    shard_positions = sort_array(collect_list(struct("shard", "position")))
    sampled = mix.draws.groupBy("key").agg(
        F.sum("size").alias("taken"), shard_positions.alias("places")
    )
    joined = join_null_safe(
        mix.sizes.join(sampled, "key", "left"),
        broadcast_if_small(mix.sources),
        ["source"],
    )
    return joined.selectExpr(
        "key.id AS doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "places",
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans for all rules.

    Base rule spans cover the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, spans_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return with_secrets(read_table(spark, corpus_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return with_page_text(read_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def piece_encodings(
    spark: SparkSession, corpus_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids with the results of the parity and round-trip checks."""
    encoded = encode_texts(
        read_table(spark, corpus_dir, "documents"), PieceModel.load(model_file)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "has_parity", "round_trips")


def document_token_counts(
    spark: SparkSession, corpus_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token and pre-token counts, and the length and score of its unigram segmentation."""
    token_counts = with_token_counts(
        read_table(spark, corpus_dir, "documents"), PieceModel.load(model_file)
    )
    return token_counts.select(
        "doc_id",
        "source",
        "n_tokens",
        "n_pre_tokens",
        "n_unigram_tokens",
        "unigram_score",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using a tagger trained with 25% of the documents held out."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    labelled = with_languages(docs, fit_language_tagger(docs.filter(~held_out)))
    return labelled.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def document_scores(
    spark: SparkSession, corpus_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's log probability under language models trained with 20% of the documents held out."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_documents(
        docs, PieceModel.load(model_file), held_out=in_fold("doc_id", 5, 1)
    )
