"""Synthetic exports with low-cardinality ids and values, so ties, self-votes, duplicates and missing data are common.

The malformed JSON lists, vectors and dates are intentional.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_exports

TIMES = [
    datetime(2023, 4, 30, 23, 59, 59, 999_999),
    *[datetime(2023, 5, day, hour) for day in (1, 2, 7, 8, 10, 11) for hour in (0, 23)],
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 30, 23, 59, 59),
    datetime(2024, 5, 1),
    datetime(2024, 6, 1),
]
MALFORMED_LISTS = [
    None,
    "",
    "null",
    "[]",
    "[1, 2",
    "[1] x",
    '{"a": 1, "a": 2}',
    " [ 1 ,2 ]\n",
    '["1"]',
    "[1, null]",
]
DAYS = [
    "2023-05-01",
    "2023-05-08",
    "2023-05-09",
    "2024-02-29",
    "2023-02-29",
    "2023-6-1",
    " 2023-07-01",
    7,
    None,
]
TEXTS = [
    "",
    "A",
    "a",
    "a ",
    "￮",
    "😀",
    "잘할 것 같은 사람은?",
    "잘할 것  같은 친구",
    "노래까지?",
    "%_",
]


def write_crowded_exports(output_dir: Path, seed: int, size: int = 1) -> str:
    """Write synthetic exports with 60 users, 30 questions and 200 votes, each scaled by ``size``."""
    rng = random.Random(seed)
    user_ids = range(60 * size)
    question_ids = range(30 * size)
    piece_ids = range(120)
    vote_ids = range(200 * size)

    def sample_values(columns, null_rate):
        return {
            name: None if rng.random() < null_rate else rng.choice(choices)
            for name, choices in columns.items()
        }

    def generate_rows(ids, non_nullable=None, **nullable):
        """Generate one row per id, sampling every other column from its candidate values."""
        non_nullable = {"created_at": TIMES} | (non_nullable or {})
        return [
            {"id": row_id}
            | sample_values(non_nullable, 0)
            | sample_values(nullable, 0.04)
            for row_id in ids
        ]

    def generate_json_lists(values):
        return MALFORMED_LISTS + [
            json.dumps(rng.choices(values, k=i % 30)) for i in range(90)
        ]

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    flag_values = [0, 1]
    small_counts = [0, 1, 2, 5]
    active_user_ids = user_ids[: 8 * size]
    date_lists = generate_json_lists(DAYS)
    point_deltas = [-200, -1, 0, 5, 200]
    vectors = [
        [rng.gauss(0, 1) if axis < 8 else 0.0 for axis in range(32)] for _ in range(40)
    ]
    return write_exports(
        output_dir,
        app_users=generate_rows(
            user_ids[1:],
            **dict.fromkeys(["is_superuser", "is_staff"], [0] * 19 + [1]),
            **dict.fromkeys(
                ["report_count", "alarm_count", "pending_votes"], small_counts
            ),
            **dict.fromkeys(
                ["friend_id_list", "block_user_id_list", "hide_user_id_list"],
                generate_json_lists(user_ids),
            ),
            gender=["F", "M", "f", ""],
            point=[-3, 0, 7, 7, 100, 2**40],
            is_push_on=flag_values,
            ban_status=["N", "N", "N", "n", "W", ""],
            pending_chat=[-1, *small_counts, *small_counts],
            group_id=range(11),
        ),
        attendance=[
            {"user_id": user_id, "attendance_date_list": rng.choice(date_lists)}
            for user_id in user_ids[: 45 * size]
        ],
        class_groups=generate_rows(
            range(10), grade=small_counts, class_num=small_counts, school_id=range(8)
        ),
        schools=generate_rows(
            range(8),
            address=["경기도 광주시", "충북 청주", "제주", "제주", ""],
            student_count=small_counts,
            school_type="MH",
        ),
        questions=generate_rows(
            question_ids[1:],
            question_text=TEXTS + [f"질문 {i}" for i in range(15 * size)],
            embedding=[*vectors, [0.0] * 32, [1.0] * 31, [math.nan] * 32, [None] * 32],
        ),
        question_sets=generate_rows(
            range(40),
            {"user_id": active_user_ids},
            question_piece_id_list=generate_json_lists(piece_ids),
            opening_time=TIMES,
            status="FO",
        ),
        question_pieces=generate_rows(
            piece_ids[5:],
            question_id=[*question_ids, *[1] * 30],
            is_voted=flag_values,
            is_skipped=flag_values,
        ),
        vote_records=generate_rows(
            vote_ids,
            {"user_id": active_user_ids},
            chosen_user_id=active_user_ids,
            question_id=[*question_ids, *[1] * 30],
            question_piece_id=piece_ids[:40],
            status=["S", "s", ""],
            has_read=flag_values,
            answer_status="NY",
            answer_updated_at=[time + timedelta(microseconds=1) for time in TIMES]
            + TIMES,
        ),
        point_history=with_duplicates(
            generate_rows(
                range(1500 * size**2),
                {"user_id": active_user_ids},
                user_question_record_id=range(210 * size),
                delta_point=point_deltas,
            )
        ),
        account_logs=with_duplicates(
            generate_rows(
                range(150 * size),
                {
                    "kind": [
                        "payment",
                        "failed_payment",
                        "report",
                        "receipt",
                        "withdrawal",
                        "Payment",
                    ]
                },
                user_id=user_ids[: 20 * size],
                product_id=["heart", "Heart ", ""],
                event_id=range(14),
                plus_point=small_counts,
                reason=["", "기타", "기타 "],
            )
        ),
        promotions=generate_rows(
            range(13),
            title=["a", "a ", "b", "c"],
            plus_point=small_counts,
            created_at=[
                "2023-05-02",
                "2023-05-01T12:00:00",
                "2023-05-01 00:00:01",
                "2023-13-01",
                "soon",
            ],
        ),
        friend_links=with_duplicates(
            generate_rows(
                range(2000 * size),
                {"user_id": user_ids},
                friend_id=user_ids,
                created_at=TIMES,
            )
        ),
    )
