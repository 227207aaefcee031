"""SimHash near-duplicate detection, using deletion-variant signatures to avoid an all-pairs comparison.

When 64 bits are split into ``distance // 2 + 1`` segments, two fingerprints within that Hamming distance differ by at
most one bit in some segment. They therefore share a variant of that segment with one wildcard bit, so an equi-join on
variants finds every candidate pair, and a bit count verifies it.
"""

import random
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from pollscope.functions.vectors import array_literal
from pollscope.llm.batches import make_batch_udf, sanitize_utf8
from pollscope.llm.components import find_connected_components
from pollscope.llm.corpus import row_key, stored
from pollscope.operators.joins import join_large, join_dimension, union_all
from pollscope.session import materialize, task_count, unique_name

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
# Buckets with more fingerprints than this are split before pairwise comparison. Splitting loses no matches.
BUCKET_SIZE = 256

_FINGERPRINT_BITS = 64
_HASHES_PER_CHUNK = 2**16 - 1


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a bigint: the bitwise majority of the XXH64 hashes of all word shingles.

    Ties give a zero bit. Only ASCII letters are lowercased. Text with fewer than ``shingle_words`` words forms a
    single shingle, and null text or text with no words hashes to zero.
    """

    def hash_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return make_batch_udf(lambda: hash_batch, "bits bigint")(
        sanitize_utf8(text_column)
    )["bits"]


def _build_bit_masks(bit_positions: list[int], num_masks: int) -> Column:
    """Split the bit positions into ``num_masks`` groups and return a bitmask for each."""
    unsigned_masks = [
        sum(1 << int(bit) for bit in group)
        for group in np.array_split(bit_positions, num_masks)
    ]
    return array_literal(
        np.array(unsigned_masks, np.uint64).view(np.int64).tolist(), "bigint"
    )


def _candidate_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Bucket fingerprints so that every pair within ``max_distance`` shares a bucket with different ``side`` values.

    Variants are built from distinct segment values, so at most two values share a variant regardless of skew.
    """
    masks = _build_bit_masks(list(range(_FINGERPRINT_BITS)), max_distance // 2 + 1)
    segments = fingerprints.withColumn("mask", explode(masks)).selectExpr(
        "*", "fingerprint & mask AS value"
    )
    value_counts = materialize(
        segments.groupBy("mask", "value")
        .count()
        .repartition(task_count(segments.sparkSession))
    )
    variants = (
        value_counts.selectExpr(
            "mask",
            "value",
            f"explode(sequence(0, {_FINGERPRINT_BITS - 1})) AS wildcard",
        )
        .filter("getbit(mask, wildcard) = 1")
        .selectExpr(
            "mask",
            "wildcard",
            "value & ~(1L << wildcard) AS variant",
            "getbit(value, wildcard) AS hidden",
        )
    )
    set_bit_variants = variants.filter("hidden = 1").select("wildcard", "variant")
    one_bit_matches = join_large(
        variants.filter("hidden = 0"), set_bit_variants, ["variant", "wildcard"]
    ).selectExpr(
        "xxhash64(wildcard, variant) AS bucket",
        "mask",
        "explode(array(variant, variant | (1L << wildcard))) AS value",
    )
    exact_matches = value_counts.filter("count > 1").selectExpr(
        "xxhash64(mask, value) AS bucket", "mask", "value"
    )
    buckets = union_all(
        [one_bit_matches.withColumn("side", col("value")), exact_matches]
    )
    segment = struct("mask", "value").alias("segment")
    fingerprint_segments = segments.select(segment, "fingerprint")
    buckets = buckets.select(segment, "bucket", "side")
    members = join_dimension(
        fingerprint_segments, buckets, "segment", spread_by="fingerprint"
    )
    return members.selectExpr(
        "bucket", "coalesce(side, fingerprint) AS side", "fingerprint"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find all (``fingerprint``, ``other``) pairs among distinct fingerprints within ``max_distance`` bits.

    A pair may appear more than once, in either order. Oversized buckets are split repeatedly until none exceeds
    ``bucket_size``. Each split uses ``max_distance + 1`` random bitmasks, and a matching pair must agree on one.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"The distance has to be from 0 to {_FINGERPRINT_BITS - 1} bits, not {max_distance}."
        )
    members = _candidate_buckets(fingerprints.toDF("fingerprint"), max_distance)
    join_condition = f"bucket = its_bucket AND side < its_side AND bit_count(fingerprint ^ other) <= {max_distance}"
    pairs = []
    for level in count():
        members = stored(members, "buckets")
        bucket_counts = members.groupBy("bucket").count().filter("count > 1")
        members_with_counts = materialize(
            join_dimension(members, bucket_counts, "bucket", spread_by="fingerprint")
        )
        small_buckets = members_with_counts.filter(col("count") <= bucket_size).select(
            "bucket", "side", "fingerprint"
        )
        pairs.append(
            small_buckets.join(
                small_buckets.toDF("its_bucket", "its_side", "other"),
                expr(join_condition),
            )
        )
        oversized_buckets = members_with_counts.filter(col("count") > bucket_size)
        if oversized_buckets.count() == 0:
            break
        masks = _build_bit_masks(
            random.Random(level).sample(range(_FINGERPRINT_BITS), _FINGERPRINT_BITS),
            max_distance + 1,
        )
        exploded = oversized_buckets.withColumn("mask", explode(masks))
        members = exploded.selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket",
            "side",
            "fingerprint",
        )
    return union_all(pairs).select("fingerprint", "other")


def _assign_duplicate_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the key of its group's canonical row.

    Rows with identical fingerprints are collapsed into a single graph node.
    """
    key = row_key(id_column, text_column).alias("key")
    fingerprints = materialize(
        docs.select(key, simhash(text_column, shingle_words).alias("fingerprint"))
    )
    sort_key = struct(col("key.id").isNull().alias("lacks_id"), "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_connected_components(
        find_near_duplicate_pairs(nodes.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    root_or_self = coalesce("root", "fingerprint")
    components = materialize(
        nodes.join(roots, "fingerprint", "left").withColumn("root", root_or_self)
    )
    canonical_keys = components.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    canonical_lookup = join_dimension(
        components, canonical_keys, "root", spread_by="fingerprint"
    ).select("fingerprint", "leader")
    return join_dimension(
        fingerprints, canonical_lookup, "fingerprint", spread_by="key"
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    gives an empty result.
    """
    groups = _assign_duplicate_groups(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return groups.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, keeping the full row with the smallest id."""
    key_column = unique_name("key")
    row_number_column = unique_name("copy")
    canonical_keys = _assign_duplicate_groups(
        docs, id_column, text_column, shingle_words, max_distance
    ).filter("key = leader")
    keyed_docs = docs.withColumn(key_column, row_key(id_column, text_column))
    canonical_docs = join_large(
        keyed_docs,
        canonical_keys.select(col("key").alias(key_column)),
        key_column,
        "semi",
    )
    tiebreaker = xxhash64(to_json(struct("*").dropFields(text_column)))
    ranked = canonical_docs.withColumn(
        row_number_column,
        row_number().over(Window.partitionBy(key_column).orderBy(tiebreaker)),
    )
    return ranked.filter(col(row_number_column) == 1).drop(
        key_column, row_number_column
    )
