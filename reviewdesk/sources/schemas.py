"""Declared schemas of the six work-log tables.

Every reader in the library applies these instead of trusting the files, so a
drifting writer fails loudly at scan time rather than changing results.
Timestamps are zone-less (``TIMESTAMP_NTZ``) and hold UTC wall-clock time.
"""

from pyspark.sql import types as T

QUESTION = T.StructType(
    [
        T.StructField("uuid", T.StringType(), False),
        T.StructField("attempt_uuid", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("correctness_score", T.IntegerType()),
        T.StructField("design_score", T.IntegerType()),
        T.StructField("messages", T.StringType()),
        T.StructField("user_id_external", T.StringType()),
        T.StructField("user_type_external", T.StringType()),
        T.StructField("assignee", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("body_searchable", T.StringType()),
        T.StructField("assessor_status", T.StringType()),
    ]
)

QUESTION_STATUS = T.StructType(
    [
        T.StructField("question_uuid", T.StringType()),
        T.StructField("assignee", T.StringType()),
        T.StructField("assignee_role", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_reason", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ASSESSOR_STATUS = T.StructType(
    [
        T.StructField("question_uuid", T.StringType()),
        T.StructField("assessor_status", T.StringType()),
        T.StructField("author_uuid", T.StringType()),
    ]
)

JOB_DUPLICATE = T.StructType(
    [
        T.StructField("query_question_uuid", T.StringType()),
        T.StructField("document_question_uuid", T.StringType()),
        T.StructField("order", T.IntegerType()),
        T.StructField("relevance", T.IntegerType()),
    ]
)

FEEDBACK = T.StructType(
    [
        T.StructField("cms_question_uuid", T.StringType()),
        T.StructField("attempt_uuid", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("comment_group", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("user_input", T.StringType()),
        T.StructField("score_description", T.StringType()),
    ]
)

USER = T.StructType(
    [
        T.StructField("uuid", T.StringType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("deleted_at", T.TimestampNTZType()),
    ]
)

STATUS_ARRIVAL = T.StructType([*QUESTION_STATUS.fields, T.StructField("received_at", T.TimestampNTZType())])

REVIEW_EVENT = T.StructType([*ASSESSOR_STATUS.fields, T.StructField("created_at", T.TimestampNTZType())])

QUEUE_ENTRY = T.StructType(
    [
        T.StructField("assignee", T.StringType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("priority", T.DateType()),
    ]
)

# Table name -> schema, for the loader and for tests that build inputs.
SCHEMAS = {
    "cms_question": QUESTION,
    "cms_question_status": QUESTION_STATUS,
    "cms_question_assessor_status": ASSESSOR_STATUS,
    "cms_job_duplicate": JOB_DUPLICATE,
    "cms_feedback": FEEDBACK,
    "cms_user": USER,
    "cms_status_arrival": STATUS_ARRIVAL,
    "cms_review_event": REVIEW_EVENT,
    "review_queue_previous": QUEUE_ENTRY,
}
