"""Document fingerprinting with closed syncmers (Edgar 2021), using only DataFrame expressions.

A k-mer (``k`` consecutive symbols) is a closed syncmer if its smallest s-mer is its first or last. Selection depends
only on the k-mer, so a passage produces the same anchors regardless of its context. Anchor density is about
``2 / (k - s + 1)``, and consecutive anchors are at most ``k - s`` symbols apart.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pollscope.llm.expressions import bind_once
from pollscope.llm.succession import lead_value, drop_lookahead_rows

CODE_POINT_PATTERN = r"(?s)."
# Matches words, or single characters in scripts written without spaces: Thai, Lao, Japanese and Chinese.
WORD_PATTERN = r"[^\s\u0E00-\u0EFF\u3000-\u30FF\u3400-\u9FFF]+|\S"


@dataclass(frozen=True)
class SyncmerScheme:
    """Syncmer parameters: the regex matching one ``symbol``, and the k-mer and s-mer lengths in symbols."""

    symbol: str
    k: int
    s: int

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k - 1:
            raise ValueError(
                f"A k-mer has to hold at least three s-mers, but k is {self.k} and s is {self.s}."
            )


# Word-level anchors are unaffected by line wrapping in prose. Character-level anchors work better for code and data.
WORD_SCHEME = SyncmerScheme(WORD_PATTERN, k=5, s=2)
CHARACTER_SCHEME = SyncmerScheme(CODE_POINT_PATTERN, k=20, s=5)


def anchors(text: Column, scheme: SyncmerScheme = WORD_SCHEME) -> Column:
    """Return all closed syncmers of a text in order, each with its ``position`` in symbols and ``kmer`` hash.

    S-mers are compared by hash, and a first or last s-mer that ties with an inner one still counts as the minimum.
    Text too short to contain a syncmer gets a single anchor covering all of it. Null is treated as empty.
    """
    k, s = scheme.k, scheme.s

    def gather(
        values: Column, start: Column, offsets: list[int] | range
    ) -> list[Column]:
        return [get(values, start + offset if offset else start) for offset in offsets]

    def build_anchor(position: Column, *content: Column) -> Column:
        return struct(position.alias("position"), xxhash64(*content).alias("kmer"))

    def find_closed_syncmers(smers: Column) -> Column:
        def build_anchor_if_closed(boundary_min: Column, start: Column) -> Column:
            conditions = [
                boundary_min <= inner for inner in gather(smers, start, range(1, k - s))
            ]
            # Nest the ANDs to the right to short-circuit at the first smaller s-mer, which is usually found early.
            is_closed = reduce(lambda acc, condition: condition & acc, conditions)
            return when(
                is_closed,
                build_anchor(
                    start, *gather(smers, start, [*range(0, k - s, s), k - s])
                ),
            )

        num_kmers = size(smers) - (k - s)
        boundary_mins = zip_with(
            F.slice(smers, 1, num_kmers),
            F.slice(smers, k - s + 1, num_kmers),
            lambda a, b: least(a, b),
        )
        return array_compact(transform(boundary_mins, build_anchor_if_closed))

    def select_anchors(symbols: Column) -> Column:
        starts = sequence(lit(0), size(symbols) - s)
        smers = transform(
            starts, lambda start: xxhash64(*gather(symbols, start, range(s)))
        )
        syncmers = when(size(symbols) >= k, bind_once(smers, find_closed_syncmers))
        fallback = array(build_anchor(lit(0), symbols))
        return bind_once(
            syncmers,
            lambda anchor_array: when(
                array_size(anchor_array) > 0, anchor_array
            ).otherwise(fallback),
        )

    return bind_once(
        regexp_extract_all(coalesce(text, lit("")), lit(scheme.symbol), 0),
        select_anchors,
    )


def seeds(text_anchors: Column) -> Column:
    """Hash each pair of consecutive anchors with the distance between them. A single anchor is hashed on its own.

    Two texts share a seed when two anchors match at the same relative offset. Seeds therefore capture relative
    position as well as content, and still match when a passage is moved.
    """

    def build_seeds(anchor_array: Column) -> Column:
        def hash_pair(first: Column, second: Column) -> Column:
            return xxhash64(
                first["kmer"], second["kmer"], second["position"] - first["position"]
            )

        num_seeds = greatest(size(anchor_array) - 1, lit(1))
        return zip_with(
            F.slice(anchor_array, 1, num_seeds),
            F.slice(anchor_array, 2, num_seeds),
            hash_pair,
        )

    return bind_once(text_anchors, build_seeds)


def digest(text_seeds: Column) -> Column:
    """Return the SHA-256 digest of the seeds as 64 hex digits. Identical texts have identical digests."""
    return sha2(array_join(text_seeds.cast("array<string>"), ","), 256)


def jaccard_similarity(left_seeds: Column, right_seeds: Column) -> Column:
    """Return the Jaccard similarity of two seed sets: 1 for identical texts, 0 for unrelated ones."""
    return size(array_intersect(left_seeds, right_seeds)) / size(
        array_union(left_seeds, right_seeds)
    )


def matched_positions(left_anchors: Column, right_anchors: Column) -> Column:
    """Return each shared seed's last position in the ``left`` text and first position in the ``right`` text."""

    def tag_seeds(anchor_array: Column, side: int) -> Column:
        def tag_seed(seed: Column, i: Column) -> Column:
            return struct(
                seed.alias("seed"),
                lit(side).alias("side"),
                anchor_array[i]["position"].alias("position"),
            )

        return transform(seeds(anchor_array), tag_seed)

    def find_matches(sorted_seeds: Column) -> Column:
        def match_with_next(entry: Column, i: Column) -> Column:
            next_entry = get(sorted_seeds, i + 1)
            pair = struct(
                entry["position"].alias("left"), next_entry["position"].alias("right")
            )
            return when(
                (entry["seed"] == next_entry["seed"])
                & (entry["side"] < next_entry["side"]),
                pair,
            )

        return sort_array(array_compact(transform(sorted_seeds, match_with_next)))

    left = bind_once(left_anchors, lambda x: tag_seeds(x, 0))
    right = bind_once(right_anchors, lambda x: tag_seeds(x, 1))
    return bind_once(sort_array(concat(left, right)), find_matches)


def with_fingerprints(
    docs: DataFrame,
    text_column: str = "text",
    prefix: str = "",
    scheme: SyncmerScheme = WORD_SCHEME,
) -> DataFrame:
    """Add ``anchors``, ``seeds`` and ``fingerprint`` (seed digest) columns for the full text, prefixed by ``prefix``.

    Rows, including duplicates, are processed independently with no shuffle. Null text is treated as empty. Existing
    columns with these names are overwritten.
    """
    return (
        docs.withColumn(f"{prefix}anchors", anchors(col(text_column), scheme))
        .withColumn(f"{prefix}seeds", seeds(col(f"{prefix}anchors")))
        .withColumn(f"{prefix}fingerprint", digest(col(f"{prefix}seeds")))
    )


def compare_edits(
    partitioned_docs: DataFrame, scheme: SyncmerScheme = WORD_SCHEME
) -> DataFrame:
    """Compute the Jaccard similarity of each ``text`` to its ``edited_text`` and, as a baseline, to the next document.

    Expects the output of ``succession.partition_with_lookahead``. Adds fingerprints for both texts, plus
    ``near_edited`` and ``near_next``.
    """
    fingerprinted = with_fingerprints(
        with_fingerprints(partitioned_docs, scheme=scheme),
        "edited_text",
        "edited_",
        scheme,
    )
    original_seeds = col("seeds")
    scored = fingerprinted.withColumn(
        "near_edited", jaccard_similarity(original_seeds, col("edited_seeds"))
    )
    return drop_lookahead_rows(
        scored.withColumn(
            "near_next", jaccard_similarity(original_seeds, lead_value("seeds"))
        )
    )
