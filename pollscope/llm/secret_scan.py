"""Detect and redact credentials using only DataFrame expressions.

A trigram index prefilters the documents, so each rule's regex runs only on the few candidates that could match.
Rules with no required trigrams run on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pollscope.llm import trigrams
from pollscope.llm.expressions import (
    bind_once,
    code_point_slice,
    encode_utf32,
    prefix_scan,
)
from pollscope.operators.joins import broadcast_if_small
from pollscope.session import unique_name

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Regex rule that detects one kind of secret.

    The secret is capture group ``group`` of each leftmost, non-overlapping match, and must have at least
    ``min_length`` characters. The group must end the match, so use a lookahead for trailing context. The pattern
    must not match the empty string. With ``spans_match``, the span covers the full match (e.g. a name and its
    value), but ``min_length`` still applies to the group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Assignments to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]++)(?=-----END)",
        1,
        16,
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s/@\[]{1,128})(?=@)", 1, 4),
)
RULES = BASE_RULES + FORMAT_RULES


def _spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Find a rule's secret spans. Spark exposes no match offsets, so they are summed from match and gap lengths."""
    pattern = lit(rule.pattern)
    gaps = split(text, pattern)
    matches = regexp_extract_all(text, pattern, 0)
    offset_deltas = zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )

    def get_span_length(match: Column, secret: Column) -> Column:
        return when(
            F.length(secret) >= rule.min_length,
            F.length(match if rule.spans_match else secret),
        )

    def build_span(end: Column, length: Column) -> Column:
        start = (end - length).alias("start")
        return struct(
            start,
            lit(rule_index).alias("order"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )

    end_offsets = prefix_scan(
        array_compact(offset_deltas), lambda acc, delta: acc + delta
    )
    lengths = zip_with(
        matches, regexp_extract_all(text, pattern, rule.group), get_span_length
    )
    return F.filter(
        zip_with(end_offsets, lengths, build_span),
        lambda span: span["start"].isNotNull(),
    )


def with_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    index: DataFrame | None = None,
    output_column: str = "secrets",
) -> DataFrame:
    """Add an array of the secrets in each full text: ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then by rule, and spans from different rules may overlap. Null or empty text has no
    secrets. All rows are preserved, including those with null or duplicate ids, and an existing ``output_column`` is
    overwritten. ``index`` accepts precomputed ``trigrams.build_postings`` output for these documents; if omitted, it
    is built on the fly.
    """
    queries = {
        rule.pattern: trigrams.build_trigram_query(rule.pattern) for rule in rules
    }
    prefilters = {
        str(rule_index): queries[rule.pattern]
        for rule_index, rule in enumerate(rules)
        if queries[rule.pattern].terms
    }
    join_key = unique_name("id")
    candidate_rules_column = unique_name("admitted")
    if prefilters:
        index = (
            trigrams.build_postings(docs, id_column, text_column)
            if index is None
            else index
        )
        candidates = broadcast_if_small(
            trigrams.find_candidates(index, prefilters).toDF(
                join_key, candidate_rules_column
            )
        )
        docs = docs.join(candidates, col(id_column).eqNullSafe(col(join_key)), "left")

    text = col(text_column)
    spans_per_rule = []
    for rule_index, rule in enumerate(rules):
        is_candidate = (
            array_contains(candidate_rules_column, str(rule_index))
            if str(rule_index) in prefilters
            else lit(True)
        )
        spans_per_rule.append(
            when(
                is_candidate,
                when(text.rlike(rule.pattern), _spans(text, rule, rule_index)),
            )
        )
    sorted_spans = sort_array(flatten(array_compact(array(*spans_per_rule))))
    secrets = transform(sorted_spans, lambda span: span.dropFields("order"))
    return docs.withColumn(output_column, secrets).drop(
        join_key, candidate_rules_column
    )


def redact(text: Column, secrets: Column, replacement: str = REDACTED) -> Column:
    """Replace each group of overlapping or adjacent secrets with a single ``replacement``. Null text stays null."""

    def replace_spans(utf32_text: Column, max_ends: Column) -> Column:
        def get_preceding_text(secret: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            is_group_start = (i == 0) | (secret["start"] > previous_end)
            return when(
                is_group_start,
                code_point_slice(utf32_text, previous_end, secret["start"]),
            )

        trailing_text = code_point_slice(
            utf32_text, element_at(max_ends, -1), F.length(text)
        )
        return array_join(
            array_append(transform(secrets, get_preceding_text), trailing_text),
            replacement,
        )

    running_max_ends = prefix_scan(secrets["end"], greatest)
    redacted = bind_once(
        encode_utf32(text),
        lambda utf32_text: bind_once(
            running_max_ends, lambda max_ends: replace_spans(utf32_text, max_ends)
        ),
    )
    return when(size(secrets) > 0, redacted).otherwise(text)


def redact_documents(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str = "n_chars",
) -> DataFrame:
    """Redact secrets in the text column, preserving all rows and columns. Rows without secrets are unchanged.

    If ``length_column`` exists, it is updated with the length of each redacted text.
    """
    secrets_column = unique_name("secrets")
    scanned = with_secrets(
        docs, rules, id_column, text_column, output_column=secrets_column
    )
    redacted = scanned.withColumn(
        text_column, redact(col(text_column), col(secrets_column))
    )
    if length_column in docs.columns:
        length = when(size(secrets_column) > 0, F.length(text_column)).otherwise(
            col(length_column)
        )
        redacted = redacted.withColumn(length_column, length)
    return redacted.drop(secrets_column)
