"""Text encoders. Each takes a DataFrame with a ``text`` column and adds an ``embedding`` column of float arrays."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, FloatType

Encoder = Callable[[DataFrame], DataFrame]


def hashing_encoder(dimensions: int = 128) -> Encoder:
    """Build a model-free encoder that hashes words and word prefixes into L2-normalised term frequencies.

    The first two characters of a Korean word are usually its stem, so inflected forms share a feature. A text with
    no words is encoded as the zero vector.
    """

    def encode(df: DataFrame) -> DataFrame:
        words_sql = r"regexp_extract_all(lower(text), r'[^\p{IsWhite_Space}\p{P}]+', 0)"
        terms_df = df.withColumn(
            "_terms",
            expr(f"flatten(transform({words_sql}, w -> array(w, left(w, 2) || '-')))"),
        )
        term_counts_df = HashingTF(
            inputCol="_terms", outputCol="_counts", numFeatures=dimensions
        ).transform(terms_df)
        normalised_df = Normalizer(inputCol="_counts", outputCol="_unit").transform(
            term_counts_df
        )
        return normalised_df.select(
            *df.columns, vector_to_array(col("_unit"), "float32").alias("embedding")
        )

    return encode


def model_encoder(
    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]], batch_size: int = 256
) -> Encoder:
    """Build an encoder that wraps any sentence embedding model.

    ``load_model`` runs once per Python worker and returns a function that maps an array of texts to a matrix with
    one row per text.
    """
    embed_udf = predict_batch_udf(
        load_model, return_type=ArrayType(FloatType()), batch_size=batch_size
    )
    return lambda df: df.withColumn("embedding", embed_udf("text"))
