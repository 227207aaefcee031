"""Stemming of out-of-vocabulary Korean verbs using phonological rules.

The rules are regular expressions over ``sounds``, the word in Unicode NFD form, where each syllable is decomposed into
jamo (initial consonant, vowel, final consonant). Ambiguous forms resolve to the more common stem type.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, when

_VOWEL, _FINAL = "[ᅡ-ᅵ]", "[ᆨ-ᇂ]"
# The lookbehind excludes cases where 우 is part of the stem, as in 채우다 and 싸우다.
# Elsewhere it replaces a stem-final ㅂ, as in 차가운.
_B_IRREGULAR_STEM = f"(.*{_VOWEL})(?<![ᅢᅦᅬᅵ]|싸)"

# (surface pattern, stem replacement) pairs for each type of ending. The first matching rule applies.
_IDENTITY_RULES = [("(.+)", "$1")]
_BEFORE_N_RULES = [("(.+)드", "$1들"), *_IDENTITY_RULES]
_EU_FORM_RULES = [
    # A stem ending in ㄹ never takes 으, so this ㄹ comes from an irregular ㄷ, as in 깨달은.
    ("(.+)ᆯ으", "$1ᆮ"),
    (f"(.+{_FINAL})으", "$1"),
    (f"(.+{_VOWEL})으", "$1ᆺ"),
    (f"{_B_IRREGULAR_STEM}우", "$1ᆸ"),
    *_BEFORE_N_RULES,
]
_CONNECTIVE_FORM_RULES = [
    ("(.+)ᆯᄅ[ᅡᅥ]", "$1르"),
    ("(.+)ᄋ[ᅡᅥ]", "$1"),
    ("(.*)해", "$1하"),
    (f"{_B_IRREGULAR_STEM}워", "$1ᆸ"),
    ("(.+)ᅧ", "$1ᅵ"),
    ("(.+)ᅪ", "$1ᅩ"),
    ("(.+)ᅯ", "$1ᅮ"),
    ("(.+)ᅫ", "$1ᅬ"),
    ("(.+[ᄈᄑ])ᅡ", "$1ᅳ"),
    ("(.*[ᄁᄄᄈᄊᄏᄑ])ᅥ", "$1ᅳ"),
    ("(.+[ᅡᅢᅥᅦ])", "$1"),
]

# (ending pattern, stem rules, SQL context condition) tuples. The condition checks neighbouring words, since most of
# these endings also occur on nouns.
_ENDINGS = [
    ("ᆻ(?:다|던|을|는|는데|어|고|지)", _CONNECTIVE_FORM_RULES, "true"),
    ("면서|려고|려는", _EU_FORM_RULES, "true"),
    ("는데", _BEFORE_N_RULES, "true"),
    ("다가|던", _IDENTITY_RULES, "true"),
    ("게", _IDENTITY_RULES, "is_inside"),
    ("지", _IDENTITY_RULES, "precedes_negation"),
    ("고", _IDENTITY_RULES, "follows_argument OR precedes_auxiliary"),
    ("는", _BEFORE_N_RULES, "precedes_head OR follows_argument"),
    ("면", _EU_FORM_RULES, "follows_argument OR word RLIKE '.[으하]면$'"),
    (f"(?<={_FINAL}으)ᆫ", _EU_FORM_RULES, "precedes_head OR follows_argument"),
    (f"(?<={_FINAL}으)ᆯ", _EU_FORM_RULES, "precedes_head"),
    (
        f"(?<!{_FINAL}으)[ᆫᆯ]",
        _EU_FORM_RULES,
        "precedes_head OR follows_argument OR word RLIKE '..한$'",
    ),
    ("서", _CONNECTIVE_FORM_RULES, "follows_argument"),
    ("", _CONNECTIVE_FORM_RULES, "precedes_auxiliary AND NOT word LIKE '%가'"),
]


def _decompose_hangul(text: str) -> str:
    return unicodedata.normalize("NFD", text)


def verb_stem(jamo_column: str) -> Column:
    """Return the verb stem of ``word`` in NFD form, or null if no ending matches in its required context."""
    candidates = []
    for ending, stem_rules, condition in _ENDINGS:
        patterns = [
            (_decompose_hangul(f"^{surface}(?:{ending})$"), _decompose_hangul(stem))
            for surface, stem in stem_rules
        ]
        matches = [
            when(
                col(jamo_column).rlike(pattern),
                regexp_replace(jamo_column, pattern, stem),
            )
            for pattern, stem in patterns
        ]
        candidates.append(when(expr(condition), coalesce(*matches)))
    return coalesce(*candidates)
