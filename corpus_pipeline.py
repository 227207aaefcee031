"""Convert a table of raw documents into token IDs for training.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py hdfs:///corpus hdfs:///tokens

Each stage consumes the output of the previous one. All but the last preserve their input columns,
including any extra ones. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pollscope.llm.corpus import read_table, stored
from pollscope.llm.language_id import fit_language_tagger, filter_by_language_score
from pollscope.llm.mixing import plan_mix
from pollscope.llm.piece_codec import encode_texts
from pollscope.llm.piece_model import PieceModel
from pollscope.llm.queries import MIX_MAX_EPOCHS, MIX_SHARE, MIX_WEIGHTS
from pollscope.llm.secret_scan import redact_documents
from pollscope.llm.simhash import drop_near_duplicates
from pollscope.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages learned from the corpus labels.

    Null and empty texts are dropped. Only the text is scored, so duplicates and nulls in other columns do not matter.
    """
    return filter_by_language_score(docs, fit_language_tagger(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Identical rows count as duplicates, all texts without words form one cluster, and null IDs sort last.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. All rows are kept; those without secrets or text are unchanged."""
    return redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight. A document sampled twice produces two rows.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows are sampled together.
    """
    return plan_mix(docs, MIX_WEIGHTS, MIX_SHARE, MIX_MAX_EPOCHS).documents(
        with_places=False
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, using the SentencePiece model in ``TOKENIZER_DIR``.

    All rows are kept, including duplicates. Null or empty text produces no token IDs.
    """
    return encode_texts(docs, PieceModel.load()).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.target)
