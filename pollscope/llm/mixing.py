"""Mixes sources by target weight and partitions the mix into shuffled shards, using only DataFrame operations.

Each source's documents are concatenated in random order, repeated over epochs up to the source's target, and split into
fixed-size blocks. A binary tree distributes each source's exact block quota across the shards. Each split is a
multivariate hypergeometric draw, as if all blocks had been shuffled globally. Every shard then takes a disjoint range
of each source's permuted blocks and shuffles its documents. No text is shuffled until the plan is complete.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    min_by,
    regexp_count,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from pollscope.functions import alias_columns
from pollscope.functions.vectors import array_literal
from pollscope.llm.corpus import WORD_PATTERN
from pollscope.operators.joins import broadcast_if_small, join_large, join_null_safe
from pollscope.operators.ranking import with_global_row_number, with_running_total
from pollscope.session import materialize, unique_name

SHARD_WORDS = 2**24
MIN_SHARDS = 8
BLOCKS_PER_SHARD = 256

# A prime larger than any block count, so modular multiplication by it permutes the block indices.
_PRIME = 2**61 - 1

SourceWeights = Mapping[str | None, float] | Sequence[float]


def _document_key(id_column: str, source_column: str, text_column: str) -> Column:
    return struct(
        *alias_columns(
            id=col(id_column), source=col(source_column), digest=xxhash64(text_column)
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a data mix.

    ``sources`` has one row per ``source`` with its ``source_size``, ``weight`` and ``target`` word count. ``sizes`` has
    each document's ``key``, ``source`` and ``size``. ``draws`` has one row per sampled occurrence of a document: its
    ``key`` and ``size``, plus the zero-based ``epoch``, ``shard`` and ``position`` within the shard.
    """

    docs: DataFrame
    key: Column
    sources: DataFrame
    sizes: DataFrame
    draws: DataFrame

    def documents(self, with_places: bool = True) -> DataFrame:
        """Return each document once per draw; ``with_places`` adds or replaces its epoch, shard and position."""
        join_key = unique_name("key")
        placement_columns = ["epoch", "shard", "position"] if with_places else []
        keyed_df = self.docs.withColumn(join_key, self.key).drop(*placement_columns)
        return join_large(
            keyed_df,
            self.draws.select(col("key").alias(join_key), *placement_columns),
            join_key,
        ).drop(join_key)

    def write(self, output_dir: str) -> None:
        """Write the mix to a new directory, with one Parquet file per shard, sorted by position."""
        sorted_df = (
            self.documents()
            .repartition("shard")
            .sortWithinPartitions("shard", "position")
        )
        sorted_df.write.partitionBy("shard").parquet(output_dir)


def _with_weights(sources_df: DataFrame, weights: SourceWeights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError(
            "Give at least one weight, and none that is negative or infinite."
        )
    if isinstance(weights, Mapping):
        weight_entries = arrays_zip(
            *alias_columns(
                source=array_literal(weights, "string"), weight=array_literal(values)
            )
        )
        matches = F.filter(
            weight_entries, lambda entry: entry["source"].eqNullSafe(col("source"))
        )
        return sources_df.withColumn(
            "weight", coalesce(get(matches, 0)["weight"], lit(0.0))
        )
    weight = array_literal(values)[((col("position") - 1) % len(values)).cast("int")]
    return with_global_row_number(sources_df, [asc_nulls_last("source")]).select(
        *sources_df.columns, weight.alias("weight")
    )


def _with_targets(
    sources_df: DataFrame, fraction: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing any excess over a source's cap to the others."""
    word_cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= word_cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, word_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (fraction * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight * (1 + 1e-12):
            return sources_df.withColumn(
                "target", least(col("weight") * words_per_weight, word_cap)
            )
        words_per_weight = next_words_per_weight


def _bisect_quotas(nodes_df: DataFrame, seed: int) -> DataFrame:
    """Split each node's per-source ``blocks`` between its two children, giving the left child half of the total.

    Each block is assigned by a fair coin flip, then randomly chosen surplus blocks are moved to rebalance the children.
    All blocks are treated alike, so every split is equally likely and the counts are multivariate hypergeometric.
    """
    random_bits = f"shiftrightunsigned(xxhash64({seed}, node, source, word), int(greatest(64 * (word + 1) - blocks, 0)))"
    num_heads = f"aggregate(sequence(0L, (blocks - 1) div 64), 0L, (heads, word) -> heads + bit_count({random_bits}))"
    # At most about half of a child's blocks are moved, so this many draws contain enough distinct blocks.
    candidate_blocks = f"transform(sequence(1, 4 * abs(surplus) + 64), n -> pmod(xxhash64({seed}, node, -n), offered_by_all))"
    moved_blocks = f"slice(array_distinct({candidate_blocks}), 1, int(abs(surplus)))"
    num_moved_for_source = f"size(filter({moved_blocks}, block -> block < offered_so_far AND block >= offered_so_far - offered))"
    node_window = Window.partitionBy("node")
    return (
        nodes_df.withColumn("heads", expr(num_heads))
        .withColumn(
            "surplus",
            F.sum("heads").over(node_window)
            - shiftright(F.sum("blocks").over(node_window), 1),
        )
        .withColumn("offered", expr("if(surplus > 0, heads, blocks - heads)"))
        .withColumn("offered_by_all", F.sum("offered").over(node_window))
        .withColumn(
            "offered_so_far", F.sum("offered").over(node_window.orderBy("source"))
        )
        .withColumn(
            "to_left", expr(f"heads - bigint(sign(surplus)) * {num_moved_for_source}")
        )
        .selectExpr(
            "source",
            """inline(array(
                struct(2 * node AS node, first_draw, to_left AS blocks),
                struct(2 * node + 1 AS node, first_draw + to_left AS first_draw, blocks - to_left AS blocks)))""",
        )
        .filter("blocks > 0")
    )


def split_quotas(quotas_df: DataFrame, depth: int, seed: int) -> DataFrame:
    """Split each ``source``'s block ``quota`` across ``2**depth`` shards whose totals differ by at most one.

    Returns the number of ``blocks`` and the ``first_draw`` for each source and ``shard``. A source's draw ranges are
    disjoint and cover its quota exactly.
    """
    nodes_df = quotas_df.filter("quota > 0").selectExpr(
        "source", "1L AS node", "0L AS first_draw", "bigint(quota) AS blocks"
    )
    for _ in range(depth):
        nodes_df = _bisect_quotas(nodes_df, seed)
    return nodes_df.selectExpr(
        "source", f"node - {2**depth} AS shard", "first_draw", "blocks"
    )


def _assign_document_offsets(
    sizes_df: DataFrame, targets_df: DataFrame, seed: int
) -> DataFrame:
    """Sample whole documents up to each source's target, assigning each an ``epoch`` and a ``start`` word offset.

    The gap after the last document that fits is filled with the remaining document closest to it in size, if that
    reduces the error. A target is therefore missed by at most half a document, and typically by a few words.
    """
    shuffled_df = sizes_df.filter("size > 0").withColumn(
        "place", struct(xxhash64(lit(seed), "key"), "key")
    )
    offsets_df = materialize(
        join_null_safe(
            with_running_total(shuffled_df, ["source"], "place", "size"),
            targets_df,
            ["source"],
        )
        .selectExpr("*", "explode(sequence(0, int(ceil(target / total)) - 1)) AS epoch")
        .selectExpr(
            *targets_df.columns,
            "key",
            "size",
            "epoch",
            "epoch * total + before AS start",
        )
    )
    overflow_df = offsets_df.filter("start + size > target")
    gaps_df = broadcast_if_small(
        overflow_df.filter("start <= target").selectExpr(
            "source", "target - start AS gap"
        )
    )
    best_fit = min_by(
        struct(*offsets_df.columns), struct(expr("abs(size - gap)"), "start")
    ).alias("best")
    best_fit_df = (
        join_null_safe(overflow_df, gaps_df, ["source"])
        .filter("size < 2 * gap")
        .groupBy("source")
        .agg(best_fit)
    )
    return offsets_df.filter("start + size <= target").union(
        best_fit_df.select("best.*")
    )


def _sample_and_shard(
    sizes_df: DataFrame, sources_df: DataFrame, shard_words: int, seed: int
) -> DataFrame:
    total_words = sources_df.agg(F.sum(ceil("target"))).first()[0] or 1
    depth = math.ceil(math.log2(max(total_words / shard_words, MIN_SHARDS)))
    block_words = math.ceil(total_words / (2**depth * BLOCKS_PER_SHARD))
    quota_expr = f"ceil(target / {block_words}) AS quota"
    quotas_df = broadcast_if_small(
        sources_df.filter("target > 0").selectExpr("source", "target", quota_expr)
    )

    permuted_block = (
        f"(draw * ({_PRIME} % quota) + pmod(xxhash64({seed}, source), quota)) % quota"
    )
    blocks_df = (
        join_null_safe(split_quotas(quotas_df, depth, seed), quotas_df, ["source"])
        .selectExpr(
            "*", "explode(sequence(first_draw, first_draw + blocks - 1)) AS draw"
        )
        .selectExpr("source", "shard", f"{permuted_block} AS block")
    )

    sampled_df = _assign_document_offsets(sizes_df, quotas_df, seed).selectExpr(
        "*", f"least(start div {block_words}, quota - 1) AS block"
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "epoch", "key"), "key", "epoch"
    )
    position = (row_number().over(shard_window) - 1).alias("position")
    return join_null_safe(sampled_df, blocks_df, ["source", "block"]).select(
        "key", "size", "epoch", "shard", position
    )


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    fraction: float = 1.0,
    max_epochs: float = 1.0,
    *,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus word count, sampling each source for at most ``max_epochs`` epochs.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a sequence that is cycled
    over the sources in code point order. Null is a separate source and sorts last. The shard count is the smallest
    power of two that keeps shards within ``shard_words``. The plan depends on the seed, not on the partitioning.

    Null or empty texts have no words and are never sampled, and long texts are never truncated. Rows with the same id,
    source and text count as one document of their combined size and are sampled together. Empty input produces an
    empty mix.
    """
    key = _document_key(id_column, source_column, text_column)
    word_count = coalesce(regexp_count(text_column, lit(WORD_PATTERN)), lit(0))
    word_counts_df = (
        docs.select(key.alias("key"), word_count.alias("size"))
        .groupBy("key")
        .agg(F.sum("size").alias("size"))
    )
    sizes_df = materialize(word_counts_df.withColumn("source", col("key.source")))
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = _with_targets(
        materialize(_with_weights(totals_df, weights)), fraction, max_epochs
    )
    return MixPlan(
        docs,
        key,
        sources_df,
        sizes_df,
        _sample_and_shard(sizes_df, sources_df, shard_words, seed),
    )
