"""Build a trigram inverted index and compile regular expressions into Boolean trigram queries for prefiltering.

The index is case-insensitive and queries use only ASCII trigrams, so a query may return false positives but never
false negatives.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    lit,
    lower,
    size,
    when,
)

_CHUNK_BYTES = 4096
# Character classes and sets of alternatives above these sizes are not expanded. This only makes a query less selective.
_MAX_CHAR_CLASS_SIZE = 6
_MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class Query:
    """Boolean AND or OR over ``terms``, each a trigram or a subquery. A query with no terms matches every text."""

    needs_all: bool = True
    terms: tuple["Query | str", ...] = ()

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Build a predicate that checks whether the ``doc_trigrams`` array satisfies the query."""
        conditions = [
            (
                array_contains(doc_trigrams, t)
                if isinstance(t, str)
                else t.holds(doc_trigrams)
            )
            for t in self.terms
        ]
        return (
            reduce(and_ if self.needs_all else or_, conditions)
            if conditions
            else lit(True)
        )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(query for query in queries if query.terms))
    return terms[0] if len(terms) == 1 else Query(True, terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(queries))
    if not all(query.terms for query in terms):
        return Query()
    return terms[0] if len(terms) == 1 else Query(False, terms)


# Result of analysing a subpattern: either the exact set of strings it matches, or a query that every match satisfies.
_MatchInfo = frozenset[str] | Query
_EMPTY = frozenset([""])


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(known)
    )


def _analyse_character_class(members: list) -> _MatchInfo:
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    if any(
        opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members
    ) or any(last > 127 for _, last in ranges):
        return Query()
    characters = frozenset(
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    )
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else Query()


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(branch, Query) for branch in branches):
        return _any_of(map(_as_query, branches))
    return frozenset().union(*branches)


def _analyse_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    conjuncts, exact_strings = [], _EMPTY
    for part in parts:
        if isinstance(part, Query):
            conjuncts, exact_strings = [*conjuncts, exact_strings, part], _EMPTY
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], part
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in part
            )
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_repetition(
    min_repeats: int, max_repeats: int, body: _MatchInfo
) -> _MatchInfo:
    if (min_repeats, max_repeats) == (0, 1):
        return _analyse_alternation([_EMPTY, body])
    required = _analyse_concatenation([body] * min(min_repeats, 3))
    return required if min_repeats == max_repeats <= 3 else _as_query(required)


def _analyse_pattern(pattern: Iterable[tuple]) -> _MatchInfo:
    def analyse_node(opcode: object, value: object) -> _MatchInfo:
        match opcode:
            case syntax.LITERAL:
                return _analyse_character_class([(opcode, value)])
            case syntax.IN:
                return _analyse_character_class(value)
            case syntax.SUBPATTERN:
                return _analyse_pattern(value[-1])
            case syntax.BRANCH:
                return _analyse_alternation(
                    [_analyse_pattern(branch) for branch in value[1]]
                )
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
                return _analyse_repetition(
                    value[0], value[1], _analyse_pattern(value[2])
                )
            case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
                return _EMPTY
        return Query()

    return _analyse_concatenation(
        analyse_node(opcode, value) for opcode, value in pattern
    )


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a Java regex. Java-specific syntax falls back to a match-all query."""
    has_nested_class = re.search(r"\[[^\]]*(\[|&&)", re.sub(r"\\.", "", pattern))
    has_incompatible_syntax = re.search(r"\\[v0]|\(\?[a-zA-Z]*[uxU]", pattern)
    if has_nested_class or has_incompatible_syntax:
        return Query()
    try:
        return _as_query(_analyse_pattern(syntax.parse(pattern)))
    except re.error:
        return Query()


def build_postings(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Build the inverted index: a (``trigram``, ``id``) row for every three consecutive bytes of each lowercased text.

    Persist the distinct rows, sorted by trigram, to serve later queries without rescanning the texts.
    """
    # Slicing binary data takes constant time, whereas slicing a string scans it from the start.
    texts = docs.select(
        col(id_column).alias("id"), lower(text_column).cast("binary").alias("bytes")
    )
    return (
        texts.selectExpr(
            "*",
            f"explode(sequence(1, greatest(length(bytes) - 2, 1), {_CHUNK_BYTES})) AS start",
        )
        .selectExpr("id", f"substring(bytes, start, {_CHUNK_BYTES + 2}) AS chunk")
        .selectExpr(
            "*",
            "explode(if(length(chunk) >= 3, sequence(1, length(chunk) - 2), NULL)) AS start",
        )
        .selectExpr("string(substring(chunk, start, 3)) AS trigram", "id")
    )


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``id`` that satisfies at least one query, with the ``names`` of the matching queries.

    Only postings referenced by a query are shuffled. The shuffle key is the document id, so frequent trigrams do not
    become hot keys.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    doc_trigrams = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("id")
        .agg(collect_set("trigram").alias("present"))
    )
    matched_names = [
        when(query.holds(col("present")), name) for name, query in queries.items()
    ]
    return doc_trigrams.select(
        "id", array_compact(array(*matched_names)).alias("names")
    ).filter(size("names") > 0)
