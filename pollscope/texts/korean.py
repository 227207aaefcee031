"""A small Korean lexicon: particles, function words, and conjugation rules for common verbs."""

from collections.abc import Iterator

# Particles that are never a verb ending or part of a noun, so the preceding text is always a noun.
UNAMBIGUOUS_PARTICLES = "에 에서 에게 에는 에도 에서도 에서는 한테 를 의 으로 까지 부터 마다 처럼 보다 이라도 이랑 쯤".split()
# Particles that are also verb endings; stripped only once a word is known not to be a verb.
LIKELY_PARTICLES = "은 는 을 가".split()
# Particles that are also the last syllable of many nouns; stripped only if the remaining noun occurs elsewhere.
AMBIGUOUS_PARTICLES = "이 도 만 로 과 와 랑 라도".split()

# Adverbs, determiners and numerals.
FUNCTION_WORDS = (
    "거꾸로 그냥 꼭 끝내 내내 너무 늘 다 다시 단숨에 당장 더 또 뚝딱 많이 매우 먼저 몰래 못 바로 밤새 빨리 새로 슬쩍 "
    "아주 안 의외로 자주 잔뜩 잘 절대 척척 함께 혼자 새 첫 어느 어떤 모든 한 두 세 네 십 백"
).split()
# Nouns that could be mistaken for a verb form or for a noun with a particle.
PLAIN_NOUNS = (
    "가을 마을 노을 날 해 올해 새해 오해 이해 산 살 가게 사고 가면 휴가 화가 작가 회의 강의 예의 놀이 길이 높이 어린이"
).split()

# Bound nouns (which require a modifier) and auxiliary verbs. Both are grammatical rather than content words.
BOUND_NOUNS = "거 것 나위 대로 데 듯 따름 때문 만큼 뿐 수 적 채 척".split()
AUXILIARIES = (
    "되다 듯하다 만하다 말다 못하다 버리다 보다 싶다 않다 있다 주다 척하다 하다".split()
)

# Context cues for detecting verbs, matched as prefixes of the next word. The first three lists follow a modifier,
# a connective form and a negated form, respectively. Question words follow a question's topic instead.
HEAD_NOUNS = "것 듯 때 사람 친구".split()
AUXILIARY_FORMS = "주는 주고 준 줄 줘 보는 보고 본 볼 보이 보일 봐 버리 버린 버릴 내는 낼 놓 둘 있".split()
NEGATIONS = "않 못".split()
QUESTION_WORDS = "누구 누가 무엇 뭐 어디 언제 몇".split()
# Adverbs that immediately precede the verb or adjective they modify.
DEGREE_ADVERBS = "가장 너무 덜 더 매우 못 아주 안 자주 잘 제일".split()

# Stems that end compound and derived verbs, so they are matched as a suffix of any word.
DERIVATIONAL_SUFFIXES = "하 되 내 시키 스럽 롭 뜨리 거리".split()
# Other common verb and adjective stems. Forms of single-syllable stems must match the whole word.
COMMON_STEMS = (
    "가 감싸 같 건네 고르 귀엽 그리 기다리 길 깊 끼 나 나누 남기 넓 넘기 넣 놀 높 느끼 늦 다니 다독이 달리 돕 되돌리 "
    "들 떨 떨어지 마시 만나 만들 많 맛있 먹 멋있 모르 모으 무섭 믿 반짝이 받 배우 보 보내 보이 부르 비 빛나 빠르 사 "
    "사귀 살 생기 설레 세 손꼽 쉽 신나 싶 쓰 아끼 아름답 알 어렵 어울리 없 예쁘 오 울 웃 웃기 이기 이쁘 읽 입 있 잊 "
    "작 잡 재미있 좋 주 즐겁 즐기 지 지키 찍 찾 챙기 쳐다보 치 크 타 풀 헤아리 눈부시"
).split()

# Hangul syllable code points are ordered by initial consonant, vowel and final consonant, in the jamo order below.
_FIRST_SYLLABLE = ord("가")
_VOWELS = "ㅏㅐㅑㅒㅓㅔㅕㅖㅗㅘㅙㅚㅛㅜㅝㅞㅟㅠㅡㅢㅣ"
_FINALS = " ㄱㄲㄳㄴㄵㄶㄷㄹㄺㄻㄼㄽㄾㄿㅀㅁㅂㅄㅅㅆㅇㅈㅊㅋㅌㅍㅎ"
# Contractions of a stem's last vowel with the connective ending 아/어.
_VOWEL_CONTRACTIONS = {"ㅗ": "ㅘ", "ㅜ": "ㅝ", "ㅣ": "ㅕ", "ㅚ": "ㅙ", "ㅡ": "ㅓ"}
_IRREGULAR_CONNECTIVE_FORMS = {
    "하": "해",
    "돕": "도와",
    "고르": "골라",
    "모르": "몰라",
    "모으": "모아",
    "부르": "불러",
    "빠르": "빨라",
}
# Stems that keep their final ㅂ before a vowel; in all others it becomes 우.
_REGULAR_STEMS = ("입", "잡", "손꼽")


def _last_vowel_and_final(word: str) -> tuple[str, str]:
    vowel_index, final_index = divmod(
        (ord(word[-1]) - _FIRST_SYLLABLE) % (len(_VOWELS) * len(_FINALS)), len(_FINALS)
    )
    return _VOWELS[vowel_index], _FINALS[final_index]


def _replace_last_jamo(word: str, vowel: str | None = None, final: str = " ") -> str:
    """Replace the vowel or final consonant of a word's last syllable. By default, the final consonant is removed."""
    old_vowel, old_final = _last_vowel_and_final(word)
    vowel_shift = _VOWELS.index(vowel or old_vowel) - _VOWELS.index(old_vowel)
    return word[:-1] + chr(
        ord(word[-1])
        + vowel_shift * len(_FINALS)
        + _FINALS.index(final)
        - _FINALS.index(old_final)
    )


def conjugations(stem: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(form, is_connective)`` for a stem's common conjugations.

    The connective form links to a following auxiliary verb, as 들어 does in 들어 줄.
    """
    vowel, final = _last_vowel_and_final(stem)
    is_b_irregular = final == "ㅂ" and stem not in _REGULAR_STEMS
    open_stem = (
        _replace_last_jamo(stem) + "우"
        if is_b_irregular
        else _replace_last_jamo(stem) if final in " ㄹ" else stem + "으"
    )
    if stem in _IRREGULAR_CONNECTIVE_FORMS:
        connective = _IRREGULAR_CONNECTIVE_FORMS[stem]
    elif is_b_irregular or final == " ":
        connective = _replace_last_jamo(
            open_stem, _VOWEL_CONTRACTIONS.get(_last_vowel_and_final(open_stem)[0])
        )
    else:
        connective = stem + ("아" if vowel in "ㅏㅗ" else "어")

    yield connective, True
    other_forms = [
        *(_replace_last_jamo(open_stem, final=modifier) for modifier in "ㄴㄹ"),
        (open_stem if final == "ㄹ" else stem) + "는",
        *((stem if final == "ㄹ" else open_stem) + ending for ending in ("면", "면서")),
        *(stem + ending for ending in ("다", "고", "게", "던", "자고")),
        *(connective + ending for ending in ("서", "서도", "도", "요")),
        *(
            _replace_last_jamo(connective, final="ㅆ") + ending
            for ending in ("다", "을", "던")
        ),
    ]
    yield from ((form, False) for form in other_forms)
