import unicodedata

import numpy as np
import pytest

from pollscope.operators.encoders import model_encoder
from pollscope.reports.categories import category_samples
from pollscope.sources import Exports
from pollscope.statements import get_statement
from pollscope.texts import encoding, themes
from pollscope.texts.keywords import question_keywords
from pollscope.texts.korean import conjugations
from pollscope.texts.lemmas import question_lemmas
from tests import brute_force
from tests.support import axis, run_sql, collect_sorted_tuples

# Synthetic questions with manually annotated lemmas, excluding stop words.
LEMMATISED = {
    "도서관에서 소설을 가장 빨리 읽을 것 같은 사람은?": "도서관 소설 읽다",
    "체육 대회에서 상대를 이길 친구는?": "체육 대회 상대 이기다",
    "생일마다 케이크를 만들어 줄 사람": "생일 케이크 만들다",
    "목소리가 자연스러운 아나운서는 누구?": "목소리 자연스럽다 아나운서",
    "졸업식에서 노래를 부르면서 웃을 친구": "졸업식 노래 부르다 웃다",
    "어려운 문제를 조용히 해결할 사람은?": "어렵다 문제 해결하다",
    "동생에게 간식을 나눠 줄 사람": "동생 간식 나누다",
    "SNS에 사진을 자주 올릴 친구는?": "sns 사진 올리다",
    "복도에서 동생이 지갑을 떨어뜨렸다": "복도 동생 지갑 떨어뜨리다",
    "고양이를 닮은 고양이 집사": "고양이 닮다 고양이 집사",
    "새벽까지 게임을 붙잡고 있을 사람은?": "새벽 게임 붙잡다",
    "체육복을 거꾸로 걸칠 것 같은 친구": "체육복 걸치다",
    "성격이 부드러운 반장은 누구?": "성격 부드럽다 반장",
    "급식실로 제일 먼저 뛰어갈 사람": "급식실 뛰어가다",
    "숙제를 미루다가 밤을 새울 친구는?": "숙제 미루다 밤 새우다",
    "길고양이에게 이름을 붙여 줄 사람은?": "길고양이 이름 붙이다",
    "졸업하면 유명한 배우가 될 친구": "졸업하다 유명하다 배우",
    "매운 떡볶이를 참고 삼킬 사람은?": "맵다 떡볶이 참다 삼키다",
    "약속 시간을 어기지 않을 사람": "약속 시간 어기다",
    "첫인상이 무서웠던 선배는 누구?": "첫인상 무섭다 선배",
    "칠판에 낙서를 적고 도망칠 친구는?": "칠판 낙서 적다 도망치다",
    "용돈을 모아서 기부할 것 같은 사람은?": "용돈 모으다 기부하다",
    "음악을 자주 듣는 친구는?": "음악 듣다",
    "수업에서 자는 사람은?": "수업 자다",
    "복도에서 떠드는 친구": "복도 떠들다",
    "머리가 가장 짧은 선배는?": "머리 짧다 선배",
    "손이 차가운 사람은?": "손 차갑다",
    "동아리로 제일 바쁜 친구": "동아리 바쁘다",
    "수줍게 동전을 세어 볼 사람": "수줍다 동전 세다",
    "눈이 예쁜 후배는?": "눈 예쁘다 후배",
}
# Synthetic held-out set, written after all word lists and all rules except the one mapping ㄹ before 으 to ㄷ.
HELD_OUT = {
    "창문을 깨끗하게 닦는 사람은?": "창문 깨끗하다 닦다",
    "비밀을 끝까지 숨길 것 같은 친구": "비밀 끝 숨기다",
    "목소리가 가장 굵은 선생님은 누구?": "목소리 굵다 선생님",
    "가방이 제일 무거운 학생은?": "가방 무겁다 학생",
    "우산을 흔쾌히 빌려 줄 사람": "우산 빌리다",
    "슬픈 영화를 보면 눈물을 흘리는 친구는?": "슬프다 영화 눈물 흘리다",
    "계단에서 자주 넘어지는 사람은?": "계단 넘어지다",
    "운동장을 힘차게 뛰는 선수": "운동장 힘차다 뛰다 선수",
    "머리를 짧게 잘라 보고 싶은 친구": "머리 짧다 자르다",
    "어제 지각해서 혼났던 사람은?": "어제 지각하다 혼나다",
    "손을 흔드는 모습이 반가운 친구": "손 흔들다 모습 반갑다",
    "책상을 옮기고 바닥을 쓸어 줄 사람은?": "책상 옮기다 바닥 쓸다",
    "배가 고프면 화를 참지 못하는 사람": "배 고프다 화 참다",
    "별명을 잘 지을 것 같은 친구는?": "별명 짓다",
    "표정이 가장 밝은 후배는?": "표정 밝다 후배",
    "물병을 가득 채워 놓는 사람": "물병 채우다 놓다",
    "공원을 오래 걸을 것 같은 친구": "공원 걷다",
    "글씨가 제일 나쁜 짝꿍은 누구?": "글씨 나쁘다 짝꿍",
    "신발을 벗고 교실에 들어온 사람은?": "신발 벗다 교실 들어오다",
    "공을 멀리 던지는 친구는?": "공 던지다",
}


def min_precision_recall(actual, expected, lemma_filter=lambda lemma: True):
    """Return the lower of precision and recall for the lemmas that pass `lemma_filter`."""
    pairs = [
        [
            list(filter(lemma_filter, lemmas))
            for lemmas in (actual[text], reference.split())
        ]
        for text, reference in expected.items()
    ]
    true_positives = sum(
        lemma in reference for predicted, reference in pairs for lemma in predicted
    )
    return true_positives / max(
        sum(map(len, lemma_lists)) for lemma_lists in zip(*pairs, strict=True)
    )


def catalogue(texts):
    return [
        {"id": question_id, "question_text": text}
        for question_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def vectors(each_source):
    return (
        run_sql(get_statement("text_vectors"), each_source)
        .to_pandas()
        .dropna()
        .set_index("question")
        .vector
    )


def test_keywords_strip_one_trailing_suffix_and_one_particle(spark, exports_of):
    cases = {
        "가장 PRO 같은 사람은?": ("가장 pro 같은 ", "pro 같은"),
        "짝꿍이라도??": ("짝꿍이", "짝꿍이"),
        "노래까지친구": ("노래", "노래"),
        "춤\xa0춤　친구\n": ("춤\xa0춤　친구\n", "춤 춤"),
        "누구？": ("누구？", "누구？"),
        "ΟΔΟΣ İ": ("οδος i̇", "οδος i̇"),
        "": ("", ""),
    }
    result_df = question_keywords(
        spark, exports_of(questions=catalogue([*cases, None, ""]))
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (text, *expected) for text, expected in cases.items()
    )


@pytest.mark.parametrize(
    "stem, forms",
    [
        ("하", "한 할 하는 해 했다"),
        ("만들", "만든 만들 만드는 만들어 만들면"),
        ("받", "받은 받을 받아 받으면 받았다"),
        ("쉽", "쉬운 쉬울 쉽게 쉬워"),
        ("기다리", "기다린 기다릴 기다려"),
    ],
)
def test_conjugations_follow_phonological_rules(stem, forms):
    assert set(forms.split()) <= {form for form, _ in conjugations(stem)}


def test_lemmas_meet_precision_recall_threshold_and_normalize_unicode(
    spark, exports_of
):
    first_text = next(iter(LEMMATISED))
    edge_cases = [unicodedata.normalize("NFD", first_text), "", "??", first_text * 300]
    export_dir = exports_of(questions=catalogue([*LEMMATISED, *edge_cases]))
    actual = dict(
        collect_sorted_tuples(question_lemmas(spark, export_dir), "question", "lemmas")
    )
    assert min_precision_recall(actual, LEMMATISED) >= 0.9
    assert [actual[text] for text in edge_cases] == [
        actual[first_text],
        [],
        [],
        actual[first_text] * 300,
    ]


def test_held_out_verbs_and_nouns_meet_precision_recall_threshold(spark, exports_of):
    actual = dict(
        collect_sorted_tuples(
            question_lemmas(spark, exports_of(questions=catalogue(HELD_OUT))),
            "question",
            "lemmas",
        )
    )
    assert (
        min_precision_recall(actual, HELD_OUT, lambda lemma: lemma.endswith("다"))
        >= 0.8
    )
    assert (
        min_precision_recall(actual, HELD_OUT, lambda lemma: not lemma.endswith("다"))
        >= 0.8
    )


def test_lemmatizer_restores_irregular_final_consonant_before_vowel(spark, exports_of):
    cases = {
        "실수를 깨달은 사람": ["실수", "깨닫다"],
        "소문을 들으면": ["소문", "듣다"],
    }
    result_df = question_lemmas(spark, exports_of(questions=catalogue(cases)))
    assert dict(collect_sorted_tuples(result_df, "question", "lemmas")) == cases


def test_stop_lemmas_can_be_overridden(spark, exports_of):
    export_dir = exports_of(questions=catalogue(["간식을 나눠 줄 것 같은 사람"]))
    assert question_lemmas(spark, export_dir, stop_lemmas=["간식"]).first().lemmas == [
        "나누다",
        "주다",
        "것",
    ]


def test_default_embeddings_are_more_similar_for_texts_with_shared_words(
    spark, exports_of
):
    texts = [
        "노래를 잘 부르는 친구",
        "노래를 잘 듣는 친구",
        "수학 시험 만점",
        "",
        "긴 글 " * 5_000,
    ]
    actual = (
        encoding.question_encoding(spark, exports_of(questions=catalogue(texts * 2)))
        .toPandas()
        .set_index("text")
    )
    assert actual.source.value_counts().to_dict() == {"question": 5, "topic": 5}
    embeddings = np.stack(actual.embedding[texts])
    assert embeddings.shape == (5, 128) and np.isfinite(embeddings).all()
    assert embeddings[0] @ embeddings[1] > 0.6 > 0.3 > embeddings[0] @ embeddings[2]


def test_custom_model_can_encode_and_categorize(spark, exports_of):
    def load_digit_model():
        return lambda texts: np.array(
            [[str(digit) in text for digit in range(10)] for text in texts], np.float32
        )

    encoder = model_encoder(load_digit_model)
    export_dir = exports_of(questions=catalogue(["number 4", "number 9"]))
    assert (
        encoding.question_encoding(spark, export_dir, encoder)
        .where("text = 'about 2'")
        .first()
        .embedding[2]
        == 1
    )
    result_df = encoding.categorize_with_encoder(
        **Exports(spark, export_dir).tables("questions", "topics"), encoder=encoder
    )
    assert collect_sorted_tuples(result_df, "question", "category_nlp") == [
        ("number 4", "topic 4"),
        ("number 9", "기타"),
    ]


def test_encodes_only_texts_with_impressions_and_no_embedding(
    spark, exports_of, warehouse
):
    def load_digit_model():
        return lambda texts: np.array(
            [[str(digit) in text for digit in range(10)] for text in texts], np.float32
        )

    questions = catalogue(["stored 4", "new 4", "new 4", "", "never shown"])
    export_dir = exports_of(
        questions=[questions[0] | {"embedding": axis(2)}, *questions[1:]],
        question_sets=[
            {"id": 1, "user_id": 1, "question_piece_id_list": "[0, 1, 2, 3]"}
        ],
        question_pieces=[
            {"id": question_id, "question_id": question_id} for question_id in range(4)
        ],
    )
    for _ in range(2):
        result_df = encoding.new_question_categories(
            spark, export_dir, warehouse.root, encoder=model_encoder(load_digit_model)
        )
        assert collect_sorted_tuples(result_df) == [
            ("", True, "기타", 0, 1, 1, 0),
            ("new 4", True, "topic 4", 1, 2, 2, 0),
            ("stored 4", False, "topic 2", 1, 1, 1, 0),
        ]
    published = collect_sorted_tuples(
        warehouse.read("question_metrics_categorised"), "question_id", "category_nlp"
    )
    assert published == [(0, "topic 2"), (1, "topic 4"), (2, "topic 4"), (3, "기타")]


def test_categorizing_new_questions_preserves_metrics(spark, each_source):
    metrics = (
        run_sql(get_statement("question_metrics_daily"), each_source)
        .to_pandas()
        .groupby("question_text")
    )
    actual = (
        encoding.new_question_categories(spark, each_source)
        .toPandas()
        .set_index("question")
        .sort_index()
    )
    metric_cols = ["exposed_impressions", "voted_users", "point_used_total"]
    assert actual[metric_cols].to_dict() == metrics[metric_cols].sum().to_dict()
    assert (
        actual.category_nlp[~actual.is_encoded].to_dict()
        == metrics.category_nlp.first().dropna().to_dict()
    )
    assert actual.notna().all(axis=None) and actual.is_encoded.any()


def test_question_clusters_use_best_k_from_sweep(
    spark, each_source, warehouse, vectors
):
    sweep = themes.question_cluster_sweep(spark, each_source).toPandas().set_index("k")
    clusters = themes.question_clusters(spark, each_source, warehouse.root).toPandas()
    points = np.stack(vectors[clusters.question])
    best_k = clusters.best_k.unique().item()
    assert set(sweep.text_count) == {len(clusters)} == {len(vectors)}
    assert list(sweep.index[sweep.is_best]) == [sweep.silhouette.idxmax()] == [best_k]
    assert all(
        sweep.inertia[k] <= 1.05 * brute_force.median_inertia(points, k)
        for k in range(4, 9)
    )
    brute_force.assert_valid_clustering(
        points, clusters.cluster.to_numpy(), best_k, clusters.silhouette.unique().item()
    )
    assert (
        warehouse.read("question_cluster_samples").count()
        == clusters.cluster.value_counts().clip(upper=5).sum()
    )


def test_clustering_requires_enough_distinct_vectors(spark, exports_of):
    export_dir = exports_of(
        questions=[
            {"id": n, "question_text": str(n), "embedding": axis(n % 4)}
            for n in range(9)
        ]
    )
    assert themes.question_cluster_sweep(spark, export_dir).count() == 0
    with pytest.raises(ValueError, match="distinct question vectors"):
        themes.question_clusters(spark, export_dir)


def test_category_silhouette_matches_brute_force(spark, each_source, vectors):
    categories = (
        run_sql(get_statement("question_categories"), each_source)
        .to_pandas()
        .set_index("question")
    )
    labels = categories.category_nlp[vectors.index]
    exact_scores = brute_force.silhouettes(np.stack(vectors), labels.to_numpy())
    actual = collect_sorted_tuples(themes.category_silhouette(spark, each_source))
    assert [row[:2] for row in actual] == sorted(labels.value_counts().items())
    for category, _, *scores in actual:
        assert scores == pytest.approx(
            [exact_scores[labels == category].mean(), exact_scores.mean()], abs=0.005
        )


def test_category_samples_come_from_their_category(spark, each_source):
    texts_by_category = (
        run_sql(get_statement("question_categories"), each_source)
        .to_pandas()
        .groupby("category_nlp")
        .question.agg(set)
    )
    samples = category_samples(spark, each_source).toPandas()
    assert set(samples.category_nlp) == set(texts_by_category.index)
    for category, sample in samples.groupby("category_nlp"):
        assert (
            len(set(sample.question) & texts_by_category[category])
            == sample.draw.max()
            == min(5, len(texts_by_category[category]))
        )
        assert set(sample.text_count) == {len(texts_by_category[category])}


def test_keyword_clustering_scores_best_when_filler_words_are_the_only_noise(
    spark, exports_of
):
    subjects = [
        "축구 시합",
        "노래 연습",
        "수학 숙제",
        "그림 대회",
        "여행 계획",
        "요리 수업",
    ]
    fillers = ["정말 진짜", "항상 제일", "꽤 엄청", "좀 되게", "가장 제법"]
    export_dir = exports_of(
        questions=catalogue(
            f"{filler} {subject}?" for subject in subjects for filler in fillers
        )
    )
    result_df = themes.keyword_cluster_comparison(spark, export_dir)
    assert collect_sorted_tuples(
        result_df.where("is_best"), "variant", "k", "text_count"
    ) == [("keywords", 5, 30)]
