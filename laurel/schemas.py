"""Declared schemas of the site's twelve tables, and their key rules.

Nothing is inferred: every read uses these types, and a file whose columns
differ is rejected by the strict loader.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "accounts": _schema(
        ("account_id", LongType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("password_hash", StringType()),
        ("is_verified", BooleanType()),
        ("is_active", BooleanType()),
        ("created_at", TimestampType()),
        ("updated_at", TimestampType()),
    ),
    "profiles": _schema(
        ("profile_id", LongType()),
        ("account_id", LongType()),
        ("biography", StringType()),
        ("linkedin_url", StringType()),
        ("profile_image_path", StringType()),
        ("created_at", TimestampType()),
        ("updated_at", TimestampType()),
    ),
    "qualifications": _schema(
        ("entry_id", LongType()),
        ("profile_id", LongType()),
        ("section", StringType()),
        ("title", StringType()),
        ("issuer", StringType()),
        ("url", StringType()),
        ("completion_date", DateType()),
    ),
    "employment": _schema(
        ("entry_id", LongType()),
        ("profile_id", LongType()),
        ("employer_name", StringType()),
        ("job_title", StringType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("is_current_role", BooleanType()),
        ("description", StringType()),
    ),
    "event_attendance": _schema(
        ("attendance_id", LongType()),
        ("event_id", LongType()),
        ("event_name", StringType()),
        ("event_date", DateType()),
        ("location", StringType()),
        ("account_id", LongType()),
        ("attended", BooleanType()),
    ),
    "bid_cycles": _schema(
        ("cycle_id", LongType()),
        ("cycle_date", DateType()),
        ("status", StringType()),
        ("created_at", TimestampType()),
    ),
    "bids": _schema(
        ("bid_id", LongType()),
        ("cycle_id", LongType()),
        ("account_id", LongType()),
        ("current_bid_amount", MONEY),
        ("bid_status", StringType()),
        ("is_winner", BooleanType()),
        ("created_at", TimestampType()),
        ("updated_at", TimestampType()),
    ),
    "featured": _schema(
        ("feature_id", LongType()),
        ("cycle_id", LongType()),
        ("account_id", LongType()),
        ("bid_id", LongType()),
        ("featured_date", DateType()),
        ("winning_bid_amount", MONEY),
    ),
    "bid_commands": _schema(
        ("command_id", LongType()),
        ("ts", TimestampType()),
        ("received_at", TimestampType()),
        ("account_id", LongType()),
        ("op", StringType()),
        ("amount", StringType()),
    ),
    "api_tokens": _schema(
        ("token_id", LongType()),
        ("account_id", LongType()),
        ("token_hash", StringType()),
        ("token_name", StringType()),
        ("permissions", StringType()),
        ("is_active", BooleanType()),
        ("expires_at", TimestampType()),
        ("created_at", TimestampType()),
    ),
    "one_time_tokens": _schema(
        ("token_id", LongType()),
        ("kind", StringType()),
        ("account_id", LongType()),
        ("token_hash", StringType()),
        ("expires_at", TimestampType()),
        ("used_at", TimestampType()),
        ("created_at", TimestampType()),
    ),
    "web_requests": _schema(
        ("request_id", LongType()),
        ("ts", TimestampType()),
        ("received_at", TimestampType()),
        ("ip_address", StringType()),
        ("http_method", StringType()),
        ("url", StringType()),
        ("authorization", StringType()),
        ("user_agent", StringType()),
        ("handler_status", IntegerType()),
        ("form_email", StringType()),
        ("form_token", StringType()),
        ("password_ok", BooleanType()),
    ),
}

TABLE_NAMES = list(SCHEMAS)

# Forms that wait to be taken in; they are no part of the site's stored tables.
SCHEMAS["form_posts"] = _schema(
    ("post_id", LongType()),
    ("ts", TimestampType()),
    ("received_at", TimestampType()),
    ("account_id", LongType()),
    ("section", StringType()),
    ("op", StringType()),
    ("qualification_id", LongType()),
    ("employment_id", LongType()),
    ("content_type", StringType()),
    ("body", StringType()),
)

# Columns that must never be null, per table.
NOT_NULL: dict[str, list[str]] = {
    "accounts": ["account_id", "created_at", "email", "full_name", "is_active",
                 "is_verified", "password_hash", "updated_at"],
    "profiles": ["account_id", "created_at", "profile_id", "updated_at"],
    "qualifications": ["entry_id", "profile_id", "section", "title"],
    "employment": ["employer_name", "entry_id", "is_current_role", "job_title", "profile_id"],
    "event_attendance": ["account_id", "attendance_id", "attended", "event_date",
                         "event_id", "event_name"],
    "bid_cycles": ["created_at", "cycle_date", "cycle_id", "status"],
    "bids": ["account_id", "bid_id", "bid_status", "created_at", "current_bid_amount",
             "cycle_id", "is_winner", "updated_at"],
    "featured": ["account_id", "bid_id", "cycle_id", "feature_id", "featured_date",
                 "winning_bid_amount"],
    "bid_commands": ["account_id", "command_id", "op", "received_at", "ts"],
    "api_tokens": ["created_at", "is_active", "permissions", "token_hash", "token_id",
                   "token_name"],
    "one_time_tokens": ["account_id", "created_at", "expires_at", "kind", "token_hash",
                        "token_id"],
    "web_requests": ["handler_status", "http_method", "received_at", "request_id", "ts", "url"],
}

# Unique keys besides the primary key (the first column); True means the
# comparison ignores case.
UNIQUE_KEYS: list[tuple[str, str, bool]] = [
    ("accounts", "email", True),
    ("profiles", "account_id", False),
    ("bid_cycles", "cycle_date", False),
    ("featured", "featured_date", False),
    ("api_tokens", "token_hash", False),
    ("one_time_tokens", "token_hash", False),
]

# Parent table of each reference column.
PARENTS: dict[str, tuple[str, str]] = {
    "account_id": ("accounts", "account_id"),
    "profile_id": ("profiles", "profile_id"),
    "cycle_id": ("bid_cycles", "cycle_id"),
    "bid_id": ("bids", "bid_id"),
}

# What a deleted row takes along: per table its key and the parents named by its columns.
# Parents come before their children.
DEPENDENTS: dict[str, tuple[str, dict[str, str]]] = {
    "accounts": ("account_id", {}),
    "bid_cycles": ("cycle_id", {}),
    "profiles": ("profile_id", {"account_id": "accounts"}),
    "event_attendance": ("attendance_id", {"account_id": "accounts"}),
    "one_time_tokens": ("token_id", {"account_id": "accounts"}),
    "bids": ("bid_id", {"account_id": "accounts", "cycle_id": "bid_cycles"}),
    "qualifications": ("entry_id", {"profile_id": "profiles"}),
    "employment": ("entry_id", {"profile_id": "profiles"}),
    "featured": ("feature_id", {"account_id": "accounts", "cycle_id": "bid_cycles", "bid_id": "bids"}),
    "api_tokens": ("token_id", {"account_id": "accounts"}),
}
OUTLIVES_PARENT = {"api_tokens"}  # keeps its rows and loses the link

# Maximum lengths of text columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "accounts": {"full_name": 255, "email": 255},
    "profiles": {"linkedin_url": 2048, "profile_image_path": 500},
    "qualifications": {"title": 255, "issuer": 255, "url": 2048},
    "employment": {"employer_name": 255, "job_title": 255},
    "event_attendance": {"event_name": 255},
    "api_tokens": {"token_name": 255, "permissions": 500},
}

# Tables whose rows describe requests or commands and are written partitioned
# by the UTC day of their event time.
DAY_PARTITIONED = {"web_requests": "ts", "bid_commands": "ts"}
