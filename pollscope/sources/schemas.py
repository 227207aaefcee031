"""Schemas of the app's exported tables, limited to the columns and types that the jobs depend on."""

# The twelve tables of the daily export, which are staged and profiled together.
EXPORT_COLUMNS: dict[str, dict[str, str]] = {
    "app_users": {
        "id": "bigint",
        "created_at": "timestamp_ntz",
        "is_superuser": "int",
        "is_staff": "int",
        "gender": "string",
        "point": "bigint",
        "is_push_on": "int",
        "ban_status": "string",
        "report_count": "bigint",
        "alarm_count": "bigint",
        "pending_chat": "bigint",
        "pending_votes": "bigint",
        "friend_id_list": "string",
        "block_user_id_list": "string",
        "hide_user_id_list": "string",
        "group_id": "bigint",
    },
    "attendance": {"user_id": "bigint", "attendance_date_list": "string"},
    "class_groups": {
        "id": "bigint",
        "grade": "int",
        "class_num": "int",
        "school_id": "bigint",
    },
    "schools": {
        "id": "bigint",
        "address": "string",
        "student_count": "bigint",
        "school_type": "string",
    },
    "questions": {
        "id": "bigint",
        "question_text": "string",
        "embedding": "array<float>",
    },
    "topics": {
        "id": "bigint",
        "name": "string",
        "phrases": "array<string>",
        "embedding": "array<float>",
    },
    "question_sets": {
        "id": "bigint",
        "question_piece_id_list": "string",
        "opening_time": "timestamp_ntz",
        "status": "string",
        "created_at": "timestamp_ntz",
        "user_id": "bigint",
    },
    "question_pieces": {
        "id": "bigint",
        "question_id": "bigint",
        "is_voted": "int",
        "is_skipped": "int",
        "created_at": "timestamp_ntz",
    },
    "vote_records": {
        "id": "bigint",
        "user_id": "bigint",
        "chosen_user_id": "bigint",
        "question_id": "bigint",
        "question_piece_id": "bigint",
        "created_at": "timestamp_ntz",
        "status": "string",
        "has_read": "int",
        "answer_status": "string",
        "answer_updated_at": "timestamp_ntz",
    },
    "point_history": {
        "id": "bigint",
        "user_id": "bigint",
        "user_question_record_id": "bigint",
        "delta_point": "bigint",
        "created_at": "timestamp_ntz",
    },
    "account_logs": {
        "id": "bigint",
        "kind": "string",
        "user_id": "bigint",
        "created_at": "timestamp_ntz",
        "product_id": "string",
        "event_id": "bigint",
        "plus_point": "bigint",
        "reason": "string",
    },
    "promotions": {
        "id": "bigint",
        "title": "string",
        "plus_point": "bigint",
        "created_at": "string",
    },
}

# The daily export plus the friendship log, which only the onboarding report reads.
DECLARED_COLUMNS = EXPORT_COLUMNS | {
    "friend_links": {
        "id": "bigint",
        "user_id": "bigint",
        "friend_id": "bigint",
        "created_at": "timestamp_ntz",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
