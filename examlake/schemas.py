"""Explicit schemas, as ordered mappings from column name to Spark SQL type. Schema inference is never used."""

from collections.abc import Mapping

Schema = Mapping[str, str]

MESSAGES = {"message_id": "bigint", "publish_time": "timestamp", "payload": "string"}

PAYLOAD_FIELDS = {
    "event_id": "string",
    "event_type": "string",
    "test_id": "string",
    "student_id": "string",
    "question_id": "string",
    "session_id": "string",
    "answer": "string",
    "is_correct_answer": "boolean",
    "attempt_no": "int",
}

EVENTS = {
    **PAYLOAD_FIELDS,
    "event_time": "timestamp",
    "process_ts": "timestamp",
    "extras": "string",
}

# An event with the id of its source bus message. The id is null for events loaded by other means.
LANDED_EVENTS = {**EVENTS, "message_id": "bigint"}

DEAD_LETTERS = {
    "message_id": "bigint",
    "publish_time": "timestamp",
    "raw": "string",
    "reason": "string",
}

# An input line that is not a valid event. ``delivery`` identifies the version of the file that was read.
REJECTED_LINES = {"delivery": "string", "raw": "string", "reason": "string"}

SESSION_MEASURES = {
    "session_start": "timestamp",
    "session_end": "timestamp",
    "duration_seconds": "bigint",
    "questions_viewed": "bigint",
    "questions_submitted": "bigint",
    "expired": "int",
    "event_day": "date",
}

SESSIONS = {
    "session_id": "string",
    "test_id": "string",
    "student_id": "string",
    **SESSION_MEASURES,
}

STUDENT_RECORD = {"student_name": "string", "class_name": "string", "email": "string"}

STUDENTS = {
    "student_id": "string",
    **STUDENT_RECORD,
    "is_current": "boolean",
    "start_date": "date",
    "end_date": "date",
}

STUDENT_UPDATES = {
    "update_id": "bigint",
    "student_id": "string",
    **STUDENT_RECORD,
    "effective_date": "date",
    "received_ts": "timestamp",
}

TESTS = {
    "test_id": "string",
    "test_name": "string",
    "teacher_id": "string",
    "title": "string",
    "total_questions": "int",
    "subject": "string",
    "creation_date": "date",
    "deadline_date": "date",
}

QUESTIONS = {
    "question_id": "string",
    "test_id": "string",
    "question_text": "string",
    "answer_options": "array<string>",
    "question_order": "int",
    "correct_answer": "string",
    "difficulty_tag": "string",
}

TEACHERS = {"teacher_id": "string", "teacher_name": "string", "department": "string"}

# Event ids are client-generated, so they are only unique per student.
# The event id comes first because its leading bytes vary more, which speeds up sorting.
EVENT_KEY = ("event_id", "student_id")
# Question ids are only unique within a test.
QUESTION_KEY = ("test_id", "question_id")
# A sitting is one session's activity on one test.
SITTING_KEY = ("test_id", "session_id")
# A test taker is one student in one test, across all their sessions.
TAKER_KEY = ("test_id", "student_id")


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return a schema containing only the named columns."""
    return {name: schema[name] for name in names}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark's readers accept."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
