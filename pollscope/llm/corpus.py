"""Shared helpers for corpus operators: table I/O, the word pattern, fold assignment and join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from pollscope.session import new_scratch_path, unique_name

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC-32 of its id as a string. Null ids match no fold."""
    return (crc32(col(id_column).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite join key from the row's id and a hash of its text."""
    return F.struct(col(id_column).alias("id"), xxhash64(text_column).alias("digest"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_name("fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in the shared scratch directory and read it back.

    Use this for results too large to checkpoint uncompressed, and for iterative joins: a checkpoint inherits its
    plan's size estimate, which each iteration would square, whereas a Parquet table reports its actual size.
    """
    scratch_path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(scratch_path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)
