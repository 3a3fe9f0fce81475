"""Ready-made access-log jobs over a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.operators import access, insights, ratelimit
from laurel.session import new_run_dir
from laurel.sources.sinks import append_by_day, read_day_partitioned
from laurel.sources.tables import load_tables


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    requests = t.requests("ts", "url", "authorization", "handler_status")
    return access.classify_requests(access.api_requests(requests), t.api_tokens).select(
        "request_id", "decision", "status", "api_token_id", "account_id"
    )


def api_rate_limit_decisions(spark: SparkSession, data_dir: str, max_requests: int = ratelimit.API_MAX) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ratelimit.decisions(access.api_rate_limit(t.web_requests, max_requests=max_requests), "ip_address")


def auth_rate_limit_decisions(spark: SparkSession, data_dir: str, max_requests: int = ratelimit.AUTH_MAX) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ratelimit.decisions(access.auth_rate_limit(t.web_requests, max_requests=max_requests), "ip_address")


def _logged(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    t = load_tables(spark, data_dir)
    gated = access.gateway(t.web_requests, t.api_tokens, columns=columns)
    return access.logged_requests(gated), t.api_tokens


def token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    logged, tokens = _logged(spark, data_dir, columns=[])
    return access.token_usage(logged, tokens)


def approx_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    logged, tokens = _logged(spark, data_dir, columns=[])
    return access.approx_token_usage(logged, tokens)


def recent_requests(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    logged, _ = _logged(spark, data_dir, columns=["user_agent"])
    return access.recent_requests(logged, n)


def api_gateway_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the API gateway over the request log and write the request log by UTC day.

    Returns the written log.  Rerunning over the same input writes nothing, and
    a late request adds only its own row.
    """
    t = load_tables(spark, data_dir)
    rows = access.request_log_rows(access.gateway(t.web_requests, t.api_tokens))
    out = output_dir or new_run_dir(spark, "api_gateway_log")
    path = os.path.join(out, "api_request_logs")
    append_by_day(rows, path, "created_at", key="request_id")
    return read_day_partitioned(spark, path)


def feature_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each winning bid bought: views, clients and cost per view."""
    t = load_tables(spark, data_dir)
    log = access.request_log_rows(access.gateway(t.web_requests, t.api_tokens, columns=["user_agent"]))
    return insights.feature_reach(log, t.featured)


def classify_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    requests = t.requests("http_method", "url", "form_email", "password_ok")
    return access.classify_logins(access.login_posts(requests), t.accounts).select(
        "request_id", "outcome", "account_id", "audit_action"
    )


def login_audit(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Audit rows of limiter-allowed login posts."""
    allowed = access.auth_rate_limit(requests).where(F.col("allowed")).select("request_id")
    logins = access.login_posts(requests).distinct().join(allowed, "request_id", "left_semi")
    return access.login_audit_rows(access.classify_logins(logins, accounts))


def auth_login_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the sign-in limiter, classify logins and append the audit log by UTC day."""
    t = load_tables(spark, data_dir)
    rows = login_audit(t.web_requests, t.accounts)
    out = output_dir or new_run_dir(spark, "auth_login_audit")
    path = os.path.join(out, "auth_audit_logs")
    append_by_day(rows, path, "created_at", key="request_id")
    return read_day_partitioned(spark, path)


def sign_in_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that ran into the sign-in limit, and the accounts they tried and entered."""
    t = load_tables(spark, data_dir)
    return access.sign_in_attacks(t.web_requests, t.accounts)


def account_lookup_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return access.account_lookup_by_email(t.web_requests, t.accounts)


def redeem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    requests = t.requests("ts", "http_method", "url", "form_token")
    return access.redeem_tokens(access.token_attempts(requests), t.one_time_tokens)
