"""Declared schemas of the raw event table, the topic, messages, facts and dimensions."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw tracker events, in the tracker's own column order.
TRACKING_COLUMNS = [
    ("create_time", T.StringType()), ("bid", T.IntegerType()), ("bn", T.StringType()),
    ("campaign_id", T.IntegerType()), ("cd", T.IntegerType()), ("custom_track", T.StringType()),
    ("de", T.StringType()), ("dl", T.StringType()), ("dt", T.StringType()), ("ed", T.StringType()),
    ("ev", T.IntegerType()), ("group_id", T.IntegerType()), ("id", T.StringType()),
    ("job_id", T.IntegerType()), ("md", T.StringType()), ("publisher_id", T.IntegerType()),
    ("rl", T.StringType()), ("sr", T.StringType()), ("ts", T.StringType()), ("tz", T.IntegerType()),
    ("ua", T.StringType()), ("uid", T.StringType()), ("utm_campaign", T.StringType()),
    ("utm_content", T.StringType()), ("utm_medium", T.StringType()), ("utm_source", T.StringType()),
    ("utm_term", T.StringType()), ("v", T.IntegerType()), ("vp", T.StringType()),
]
TRACKING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRACKING_COLUMNS])

# The eight fields of an event message, in the order they are encoded.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("ts", T.StringType()), T.StructField("job_id", T.IntegerType()),
    T.StructField("custom_track", T.StringType()), T.StructField("bid", T.DoubleType()),
    T.StructField("campaign_id", T.IntegerType()), T.StructField("group_id", T.IntegerType()),
    T.StructField("publisher_id", T.IntegerType()), T.StructField("source", T.StringType()),
])
MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

# A topic as a log reader returns it (the layout of Spark's Kafka source).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The hourly fact table, without the store-assigned id.
FACT_FIELDS = [
    ("job_id", T.IntegerType()), ("dates", T.StringType()), ("hours", T.IntegerType()),
    ("disqualified_application", T.IntegerType()), ("qualified_application", T.IntegerType()),
    ("conversion", T.IntegerType()), ("company_id", T.IntegerType()), ("group_id", T.IntegerType()),
    ("campaign_id", T.IntegerType()), ("publisher_id", T.IntegerType()), ("bid_set", T.DoubleType()),
    ("clicks", T.IntegerType()), ("spend_hour", T.DoubleType()), ("sources", T.StringType()),
    ("updated_at", T.TimestampType()),
]
FACT_COLUMNS = [n for n, _ in FACT_FIELDS]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_FIELDS])
STORED_FACT_SCHEMA = T.StructType([T.StructField("id", T.LongType(), True)] + list(FACT_SCHEMA.fields))

# Grouping key of a fact row.
FACT_KEY = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id"]

# The job dimension as the load uses it.
JOB_DIMENSION_SCHEMA = T.StructType([
    T.StructField("job_id", T.IntegerType()), T.StructField("company_id", T.IntegerType()),
    T.StructField("group_id", T.IntegerType()), T.StructField("campaign_id", T.IntegerType()),
])

# Entity tables: integer id, audit columns, then text columns.
AUDIT_COLUMNS = ["created_by", "created_date", "last_modified_by", "last_modified_date", "is_active"]
ENTITY_COLUMNS = {
    "company": ["name", "is_agree_conditon", "is_agree_sign_deal", "sign_deal_user", "billing_id",
                "manage_type", "customer_type", "status", "publisher_id", "flat_rate",
                "percentage_of_click", "logo"],
    "campaign": ["campaign_name", "budget_total", "unit_budget", "start_date", "end_date", "close_date",
                 "campaign_status", "background_status", "pacing_unit", "company_id", "number_of_pacing",
                 "recommend_budget", "import_xml_url", "bid_set", "ats_type", "ats_data"],
    "ad_group": ["name", "budget_group", "status", "company_id", "campaign_id", "number_of_pacing"],
    "master_publisher": ["publisher_name", "email", "access_token", "publisher_type", "publisher_status",
                         "publisher_frequency", "curency", "time_zone", "cpc_increment", "bid_reading",
                         "min_bid", "max_bid", "countries", "data_sharing"],
    "job": ["title", "description", "work_schedule", "radius_unit", "location_state", "location_list",
            "role_location", "resume_option", "budget", "status", "error", "template_question_id",
            "template_question_name", "question_form_description", "redirect_url", "start_date",
            "end_date", "close_date", "group_id", "minor_id", "campaign_id", "company_id",
            "history_status", "ref_id"],
    "application": ["first_name", "last_name", "phone_number", "city", "postal_code", "status", "cv_url", "is_review",
                    "is_match", "is_contacted", "is_rejected", "score", "email", "job_id", "user_id", "conversation_id",
                    "country", "is_notification_email", "is_notification_sms", "publisher_id"],
    "conversation": ["name", "description"],
    "dev_user": ["user_name", "password", "email", "company_id", "phone", "user_type", "status", "login_type",
                 "profile_id", "user_client_permission_id"],
    "job_location": ["city_id", "job_id", "main_location", "radius", "reference_id", "reference_url"],
    "user_client_assignee": ["user_id", "company_id"],
    "user_role": ["user_id", "role_id", "status"],
}


def entity_schema(table: str) -> T.StructType:
    """id BIGINT followed by the audit columns and the table's own text columns."""
    names = AUDIT_COLUMNS + ENTITY_COLUMNS[table]
    return T.StructType([T.StructField("id", T.LongType(), True)]
                        + [T.StructField(n, T.StringType(), True) for n in names])
