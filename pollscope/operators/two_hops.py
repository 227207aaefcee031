"""Exact top-N items among each user's friends, without exploding a high-degree friend's items for every follower.

For regular users, friends' items are joined as packed lists, then merged and counted in one bounded array. That would
overload a task for a user with very many friends, and a popular, prolific friend could pair a third of all items with
a third of all users. These heavy users are aggregated row by row instead. A user's set of prolific friends is called a
clique; its items are counted once for all users who share it and pruned to the few that can reach the top N.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod, xxhash64

from pollscope.functions import alias_columns
from pollscope.operators import id_sets
from pollscope.operators.joins import (
    broadcast_if_small,
    join_large,
    join_dimension,
    union_all,
)
from pollscope.operators.ranking import repeat_rows, with_running_total, top_n_per_group
from pollscope.session import materialize, task_count

# Skew thresholds: the item count above which a friend is prolific, and the combined size of the friends' lists above
# which a user is heavy.
MAX_LIST_SIZE = 2_000
MAX_MERGED_SIZE = 100_000

# Task and batch sizes; these do not affect the result.
_ITEMS_PER_TASK = 10_000_000
_ITEMS_PER_BATCH = 100_000


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices whose ``held`` counts sum to about ``_ITEMS_PER_BATCH``."""
    for batch in batches:
        slice_ids = np.cumsum(batch["held"].to_numpy()) // _ITEMS_PER_BATCH
        for start, count in zip(
            *np.unique(slice_ids, return_index=True, return_counts=True)[1:],
            strict=True,
        ):
            yield batch.slice(start, count)


def _pack_item_lists(friend_items: DataFrame, *by: str) -> DataFrame:
    """Aggregate each group into its item count (``held``) and a packed ID set (``items``)."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield batch.drop_columns("items").append_column(
                "items", id_sets.pack_id_sets(batch["items"])
            )

    item_lists = friend_items.groupBy(*by).agg(
        *alias_columns(held="count(item)", items="sort_array(collect_list(item))")
    )
    return item_lists.filter("held > 0").mapInArrow(
        pack, f"{item_lists.drop('items').schema.toDDL()}, items binary"
    )


def _explode_item_lists(item_lists: DataFrame, *by: str) -> DataFrame:
    """Explode packed lists into one row per ``item``."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            items, offsets = id_sets.unpack_id_sets(batch["items"])
            yield batch.select(by).take(
                np.arange(len(batch)).repeat(np.diff(offsets))
            ).append_column("item", items)

    return item_lists.select(*by, "held", "items").mapInArrow(
        unpack, f"{item_lists.select(*by).schema.toDDL()}, item bigint"
    )


def _top_items_per_group(
    item_lists: DataFrame, total_items: int, *by: str
) -> DataFrame:
    """Return the ``places`` most frequent items across each group's packed lists, with their ``count``.

    The partition count scales with ``total_items``, the combined list length, so that tasks aggregate without spilling.
    """

    def count_top_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            indices, items, counts = id_sets.find_most_frequent_ids(
                batch["lists"], batch["places"].to_numpy()
            )
            yield pa.record_batch(
                {key: batch[key].take(indices) for key in by}
                | {"item": items, "count": counts}
            )

    return (
        item_lists.repartition(
            max(
                task_count(item_lists.sparkSession),
                math.ceil(total_items / _ITEMS_PER_TASK),
            ),
            *by,
        )
        .groupBy(*by)
        .agg(
            *alias_columns(
                lists="collect_list(items)", held="sum(held)", places="max(places)"
            )
        )
        .filter("held > 0")
        .mapInArrow(
            count_top_items,
            f"{item_lists.select(*by).schema.toDDL()}, item bigint, count bigint",
        )
    )


def _top_items_per_clique(
    users: DataFrame, friend_items: DataFrame, max_merged: int
) -> DataFrame:
    """Rank (``place``) the top items of the ``members`` of each ``clique``, covering its users' maximum ``places``.

    Items are hashed into buckets whose merged lists fit in one array, and tasks emit only each bucket's top items.
    """
    clique_aggs = alias_columns(
        members="any_value(members)", places="max(places)", held="max(clique_held)"
    )
    cliques = users.groupBy("clique").agg(*clique_aggs)
    max_items, total_items = cliques.selectExpr(
        "coalesce(max(held), 1)", "coalesce(sum(held), 0)"
    ).first()
    members = cliques.selectExpr("clique", "places", "explode(members) AS friend")
    bucket = pmod(xxhash64("item"), math.ceil(max_items / max_merged))
    item_lists = _pack_item_lists(
        friend_items.withColumn("part", bucket), "friend", "part"
    )
    top_items = _top_items_per_group(
        join_dimension(members, item_lists, "friend", spread_by="clique"),
        total_items,
        "clique",
        "part",
    )
    sort_keys = materialize(
        top_items.selectExpr("clique", "struct(-count, item) AS standing", "1 AS one")
    )
    ranked = with_running_total(sort_keys, ["clique"], "standing", "one")
    return ranked.selectExpr("clique", "before + 1 AS place", "standing.item")


def _count_heavy_user_candidates(
    users: DataFrame,
    regular_items: DataFrame,
    prolific_items: DataFrame,
    max_merged: int,
) -> DataFrame:
    """Count the items of non-prolific friends and the clique's top items. No other item can reach a user's top N."""
    users = users.filter("array_size(members) > 0").withColumn(
        "clique", expr("sha2(to_json(members), 256)")
    )
    required_ranks = repeat_rows(
        users.select("user", "clique", "places"), "places"
    ).withColumnRenamed("copy", "place")
    clique_top_items = required_ranks.join(
        _top_items_per_clique(users, prolific_items, max_merged), ["clique", "place"]
    )
    counts = materialize(
        union_all([regular_items, clique_top_items])
        .groupBy("user", "item")
        .agg(*alias_columns(count="count(friend)"))
    )

    candidate_pairs = join_dimension(
        counts,
        users.selectExpr("user", "explode(members) AS friend"),
        "user",
        spread_by="item",
    )
    matched_pairs = join_large(
        candidate_pairs, prolific_items, ["friend", "item"], "semi"
    ).withColumn("count", lit(1))
    return (
        union_all([counts, matched_pairs])
        .groupBy("user", "item")
        .agg(*alias_columns(count="sum(count)"))
    )


def top_items_among_friends(
    follows: DataFrame,
    friend_items: DataFrame,
    excluded: DataFrame,
    size: int,
    max_list: int = MAX_LIST_SIZE,
    max_merged: int = MAX_MERGED_SIZE,
) -> DataFrame:
    """Return the top ``size`` items per ``user`` by friend ``count``, with their ``rank``. Ties go to the lower ID.

    Takes distinct (user, friend) pairs, distinct (friend, item) pairs, and the (user, item) pairs to exclude. Items
    are integer IDs. ``friend_items`` and ``excluded`` are read several times. ``max_list`` and ``max_merged`` affect
    the query plan, not the result.
    """
    friend_items = friend_items.toDF("friend", "item")
    excluded = excluded.toDF("user", "item")
    list_sizes = materialize(
        friend_items.groupBy("friend").agg(
            *alias_columns(held="count(*)", is_prolific=f"count(*) > {max_list}")
        )
    )
    follows = materialize(
        join_dimension(
            follows.toDF("user", "friend"), list_sizes, "friend", spread_by="user"
        )
    )
    user_aggs = alias_columns(
        members="sort_array(collect_list(friend) FILTER (WHERE is_prolific))",
        clique_held="sum(held) FILTER (WHERE is_prolific)",
        merged="sum(held)",
        is_heavy=f"bool_or(is_prolific) OR sum(held) > {max_merged}",
    )
    # Keep one extra candidate per excluded item, since each exclusion may remove a top item.
    users = (
        follows.groupBy("user")
        .agg(*user_aggs)
        .join(excluded.groupBy("user").count(), "user", "left")
    )
    users = materialize(
        users.withColumn("places", expr(f"{size} + coalesce(count, 0)")).drop("count")
    )

    prolific_ids = broadcast_if_small(list_sizes.filter("is_prolific").select("friend"))
    item_lists = materialize(
        _pack_item_lists(friend_items.join(prolific_ids, "friend", "anti"), "friend")
    )
    regular_users = users.filter("NOT is_heavy")
    heavy_users = users.filter("is_heavy")
    edges = follows.filter("NOT is_prolific AND user IS NOT NULL").select(
        "user", "friend"
    )
    heavy_ids = broadcast_if_small(heavy_users.select("user"))

    def join_friend_lists(how: str) -> DataFrame:
        return join_dimension(
            edges.join(heavy_ids, "user", how),
            item_lists,
            "friend",
            spread_by="user",
            keys_like=follows,
        )

    # Union each user's ``places`` into the aggregation to avoid an extra shuffle of all edges by user.
    user_lists = union_all(
        [join_friend_lists("anti"), regular_users.select("user", "places")]
    )
    counts = [
        _top_items_per_group(
            user_lists, regular_users.agg(F.sum("merged")).first()[0] or 0, "user"
        )
    ]
    if not heavy_users.isEmpty():
        regular_items = _explode_item_lists(join_friend_lists("semi"), "user", "friend")
        counts.append(
            _count_heavy_user_candidates(
                heavy_users,
                regular_items,
                friend_items.join(prolific_ids, "friend", "semi"),
                max_merged,
            )
        )
    candidates = join_large(union_all(counts), excluded, ["user", "item"], "anti")
    return top_n_per_group(candidates, ["user"], [desc("count"), "item"], size)
