"""API and sign-in traffic: authentication, scopes, request logs, logins, one-time links.

Request order on the API is limiter, then bearer authentication, then scope.
Only requests that pass the limiter and authenticate are logged (403s are
logged, 429s and 401s are not).  The endpoint keeps its query string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.text import (
    empty_to_null,
    folded,
    is_email,
    normalised_email,
    query_param,
    split_scopes,
    url_path,
    ws_trim,
)
from laurel.operators import ratelimit
from laurel.session import cut_lineage

BEARER = "Bearer "
ANALYTICS_SCOPE = "read:analytics"
# The seven analytics endpoints that need the analytics scope.
ANALYTICS_PATHS = [
    "/api/analytics/certifications",
    "/api/analytics/courses",
    "/api/analytics/employment",
    "/api/analytics/degrees",
    "/api/analytics/bidding",
    "/api/analytics/alumni",
    "/api/analytics/graduation-years",
]
# The four sign-in forms that share one limiter per address.
AUTH_FORM_PATHS = ["/auth/register", "/auth/login", "/auth/forgot-password", "/auth/reset-password"]


def api_requests(requests: DataFrame) -> DataFrame:
    """Requests to the API (url path starting with /api/).

    The prefix holds no query string, so the whole url can be tested, which
    the Parquet scan does itself.
    """
    return requests.where(F.col("url").startswith("/api/"))


def auth_form_posts(requests: DataFrame) -> DataFrame:
    """POSTs of the four sign-in forms."""
    return requests.where(
        (F.col("http_method") == "POST") & url_path("url").isin(AUTH_FORM_PATHS)
    )


def api_rate_limit(requests: DataFrame, window=ratelimit.API_WINDOW, max_requests: int = ratelimit.API_MAX) -> DataFrame:
    """The API limiter's decisions (ip_address, request_id, ts, window_start, position, allowed)."""
    return ratelimit.rate_limit(api_requests(requests), "ip_address", window, max_requests)


def auth_rate_limit(requests: DataFrame, window=ratelimit.AUTH_WINDOW, max_requests: int = ratelimit.AUTH_MAX) -> DataFrame:
    """The shared sign-in limiter's decisions over the four form posts."""
    return ratelimit.rate_limit(auth_form_posts(requests), "ip_address", window, max_requests)


def classify_requests(requests: DataFrame, api_tokens: DataFrame) -> DataFrame:
    """Authentication and scope decision of every row of an API request table.

    Adds decision ('unauthenticated', 'forbidden', 'allowed'), status (401,
    403 or handler_status), api_token_id and account_id (NULL on 401).  The
    bearer secret is hashed with SHA-256 and matched to a token that is
    active and unexpired at the request's ts.
    """
    header = F.col("authorization")
    has_bearer = F.coalesce(header.startswith(BEARER), F.lit(False))
    secret = F.substring(header, len(BEARER) + 1, 1 << 30)
    reqs = requests.withColumn(
        "_hash", F.when(has_bearer & (F.length(secret) > 0), F.sha2(secret, 256))
    )
    tokens = api_tokens.where(F.col("is_active") == F.lit(True)).select(
        F.col("token_id").alias("_tid"),
        F.col("account_id").alias("_tacc"),
        F.col("token_hash").alias("_thash"),
        F.col("expires_at").alias("_texp"),
        split_scopes("permissions").alias("_scopes"),
    )
    cond = (F.col("_hash") == F.col("_thash")) & (
        F.col("_texp").isNull() | (F.col("_texp") > F.col("ts"))
    )
    joined = reqs.join(tokens, cond, "left")
    needs_analytics = url_path("url").isin(ANALYTICS_PATHS)
    decision = (
        F.when(F.col("_tid").isNull(), F.lit("unauthenticated"))
        .when(needs_analytics & ~F.array_contains("_scopes", ANALYTICS_SCOPE), F.lit("forbidden"))
        .otherwise(F.lit("allowed"))
    )
    status = (
        F.when(F.col("_tid").isNull(), F.lit(401))
        .when(needs_analytics & ~F.array_contains("_scopes", ANALYTICS_SCOPE), F.lit(403))
        .otherwise(F.col("handler_status"))
        .cast("int")
    )
    return (
        joined.withColumn("decision", decision)
        .withColumn("status", status)
        .withColumnRenamed("_tid", "api_token_id")
        .withColumnRenamed("_tacc", "account_id")
        .drop("_hash", "_thash", "_texp", "_scopes")
    )


GATEWAY_COLUMNS = ["request_id", "ts", "ip_address", "http_method", "url", "authorization", "handler_status"]


def gateway(
    requests: DataFrame,
    api_tokens: DataFrame,
    max_requests: int = ratelimit.API_MAX,
    columns: list[str] | None = None,
) -> DataFrame:
    """Every API request (once per request_id) through limiter, authentication and scope.

    Only (address, ts, request_id) enter the limiter's replay; its decisions
    are joined back to the authenticated request rows on request_id.
    ``columns`` narrows the request rows first (repeated deliveries are exact
    copies, so removing copies after the projection is the same).
    """
    limited = ratelimit.rate_limit(api_requests(requests), "ip_address", ratelimit.API_WINDOW, max_requests)
    rows = api_requests(requests)
    if columns is not None:
        rows = rows.select(*dict.fromkeys(GATEWAY_COLUMNS + list(columns)))
    once = rows.distinct()
    return ratelimit.with_decisions(classify_requests(once, api_tokens), limited, "ip_address")


def logged_requests(gated: DataFrame) -> DataFrame:
    """The requests the API writes to its log: allowed by the limiter and authenticated."""
    return gated.where(F.col("allowed") & (F.col("decision") != "unauthenticated"))


def request_log_rows(gated: DataFrame) -> DataFrame:
    """Request-log rows in the log's own column names; empty optional fields become NULL."""
    return logged_requests(gated).select(
        "request_id",
        "api_token_id",
        "account_id",
        "http_method",
        F.col("url").alias("endpoint_accessed"),
        F.col("status").alias("response_status_code"),
        empty_to_null("ip_address").alias("ip_address"),
        empty_to_null("user_agent").alias("user_agent"),
        F.col("ts").alias("created_at"),
    )


def token_usage(logged: DataFrame, api_tokens: DataFrame) -> DataFrame:
    """Per API token: logged requests, first and last use, distinct endpoints.

    ``logged`` holds api_token_id, ts and url per logged request.  The
    distinct count is planned by Spark as a partial aggregation on
    (token, url), so a very busy token is spread over many tasks.
    """
    stats = logged.groupBy("api_token_id").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.min("ts").alias("first_used"),
        F.max("ts").alias("last_used"),
        F.count_distinct("url").alias("unique_endpoints"),
    )
    return _usage_of_all(api_tokens, stats)


def _usage_of_all(api_tokens: DataFrame, stats: DataFrame) -> DataFrame:
    return api_tokens.select("token_id").join(
        stats.withColumnRenamed("api_token_id", "token_id"), "token_id", "left"
    ).select(
        "token_id",
        F.coalesce(F.col("total_requests"), F.lit(0)).cast("bigint").alias("total_requests"),
        "first_used",
        "last_used",
        F.coalesce(F.col("unique_endpoints"), F.lit(0)).cast("bigint").alias("unique_endpoints"),
    )


DAILY_USAGE = "api_token_id long, url string, requests long, first_used timestamp, last_used timestamp, day date"


def daily_usage(logged: DataFrame) -> DataFrame:
    """Logged requests (api_token_id, ts, url) counted per UTC day, token and url (DAILY_USAGE)."""
    return logged.groupBy(F.to_date("ts").alias("_day"), "api_token_id", "url").agg(
        F.count("*").alias("requests"), F.min("ts").alias("first_used"), F.max("ts").alias("last_used")
    ).drop("_day")


def usage_of_days(daily: DataFrame, api_tokens: DataFrame) -> DataFrame:
    """token_usage from the counts of :func:`daily_usage`."""
    stats = daily.groupBy("api_token_id").agg(
        F.sum("requests").alias("total_requests"),
        F.min("first_used").alias("first_used"),
        F.max("last_used").alias("last_used"),
        F.count_distinct("url").alias("unique_endpoints"),
    )
    return _usage_of_all(api_tokens, stats)


def approx_token_usage(logged: DataFrame, api_tokens: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """token_usage with the distinct-endpoint count estimated by a HyperLogLog sketch."""
    stats = logged.groupBy("api_token_id").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.min("ts").alias("first_used"),
        F.max("ts").alias("last_used"),
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_config_k)).alias("unique_endpoints_approx"),
    )
    return api_tokens.select("token_id").join(
        stats.withColumnRenamed("api_token_id", "token_id"), "token_id", "left"
    ).select(
        "token_id",
        F.coalesce(F.col("total_requests"), F.lit(0)).cast("bigint").alias("total_requests"),
        "first_used",
        "last_used",
        F.coalesce(F.col("unique_endpoints_approx"), F.lit(0)).cast("bigint").alias("unique_endpoints_approx"),
    )


def recent_requests(logged: DataFrame, n: int = 100) -> DataFrame:
    """The n latest logged requests of each token (ts, then request_id, descending).

    Filtering directly on the rank lets Spark cut each token to n rows per
    task before the shuffle, so a busy token moves only n rows per task.
    """
    w = Window.partitionBy("api_token_id").orderBy(F.col("ts").desc(), F.col("request_id").desc())
    return (
        logged.where(F.col("api_token_id").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .select(
            "api_token_id",
            "request_id",
            "ts",
            "http_method",
            F.col("url").alias("endpoint"),
            "status",
            "ip_address",
            "user_agent",
        )
    )


def accounts_by_email(accounts: DataFrame) -> DataFrame:
    """Accounts keyed by lower-cased email; the smallest id wins a (dirty) tie."""
    return accounts.groupBy(F.lower("email").alias("_email_key")).agg(
        F.min_by(F.struct("account_id", "is_active", "is_verified"), F.col("account_id")).alias("_acc")
    ).select(
        "_email_key",
        F.col("_acc.account_id").alias("_account_id"),
        F.col("_acc.is_active").alias("_is_active"),
        F.col("_acc.is_verified").alias("_is_verified"),
    )


def login_posts(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("http_method") == "POST") & (url_path("url") == "/auth/login"))


def classify_logins(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome and audit action of login form posts (all input columns kept).

    First that applies: invalid_form (no single address after trimming),
    unknown_email (audited login_failed, no account), disabled (not audited),
    wrong_secret (password_ok false or NULL, login_failed), success
    (login_success).  Unverified accounts may sign in.
    """
    email = normalised_email("form_email")
    rows = attempts.withColumn("_email", email).withColumn(
        "_valid", F.coalesce(is_email(ws_trim("form_email")), F.lit(False))
    )
    joined = rows.join(
        accounts_by_email(accounts),
        F.col("_valid") & (F.col("_email") == F.col("_email_key")),
        "left",
    )
    outcome = (
        F.when(~F.col("_valid"), F.lit("invalid_form"))
        .when(F.col("_account_id").isNull(), F.lit("unknown_email"))
        .when(~F.coalesce(F.col("_is_active"), F.lit(False)), F.lit("disabled"))
        .when(~F.coalesce(F.col("password_ok"), F.lit(False)), F.lit("wrong_secret"))
        .otherwise(F.lit("success"))
    )
    action = (
        F.when(F.col("outcome").isin("unknown_email", "wrong_secret"), F.lit("login_failed"))
        .when(F.col("outcome") == "success", F.lit("login_success"))
    )
    return (
        joined.withColumn("outcome", outcome)
        .withColumn("audit_action", action)
        .withColumn("account_id", F.col("_account_id"))
        .withColumn("email_attempted", F.col("_email"))
        .drop("_email", "_valid", "_email_key", "_account_id", "_is_active", "_is_verified")
    )


def sign_in_attacks(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Limiter windows of the sign-in forms in which requests were rejected.

    Columns: ip_address, window_start, requests, rejected, accounts_tried
    (distinct accounts that login posts name, rejected posts included),
    accounts_entered (those that an allowed post signed in to).
    """
    limited = auth_rate_limit(requests)
    posts = login_posts(requests).select("request_id", "form_email", "password_ok").distinct()
    logins = classify_logins(posts, accounts).select("request_id", "account_id", "outcome")
    entered = F.when(F.col("allowed") & (F.col("outcome") == "success"), F.col("account_id"))
    return (
        limited.join(logins, "request_id", "left")
        .groupBy("ip_address", "window_start")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("allowed")).alias("rejected"),
            F.count_distinct("account_id").alias("accounts_tried"),
            F.sort_array(F.collect_set(entered)).alias("accounts_entered"),
        )
        .where("rejected > 0")
    )


def login_audit_rows(classified: DataFrame) -> DataFrame:
    """Audit-log rows of classified, limiter-allowed logins."""
    return classified.where(F.col("audit_action").isNotNull()).select(
        "request_id",
        "account_id",
        "email_attempted",
        F.col("audit_action").alias("action"),
        empty_to_null("ip_address").alias("ip_address"),
        empty_to_null("user_agent").alias("user_agent"),
        F.col("ts").alias("created_at"),
    )


def account_lookup_by_email(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct typed form_email with the account it names (case and accents ignored).

    White space is significant.  The join key is the collated email, so Spark
    hashes by the collation key and no pair of rows is compared outside it.
    """
    keys = requests.where(F.col("form_email").isNotNull()).select("form_email").distinct()
    accts = accounts.select(folded("email").alias("_k"), "account_id")
    matched = keys.join(accts, folded("form_email") == F.col("_k"), "left")
    return matched.groupBy("form_email").agg(F.min("account_id").alias("account_id")).select(
        "form_email", F.col("account_id").isNotNull().alias("found"), "account_id"
    )


def token_attempts(requests: DataFrame) -> DataFrame:
    """One-time-link uses: verification GETs (token in the query) and reset-form posts."""
    path = url_path("url")
    verify = requests.where((F.col("http_method") == "GET") & (path == "/auth/verify-email")).select(
        "request_id", "ts", F.lit("verification").alias("kind"), query_param("url", "token").alias("raw_token")
    )
    reset = requests.where((F.col("http_method") == "POST") & (path == "/auth/reset-password")).select(
        "request_id", "ts", F.lit("reset").alias("kind"), F.col("form_token").alias("raw_token")
    )
    return verify.unionByName(reset)


def redeem_tokens(attempts: DataFrame, one_time_tokens: DataFrame) -> DataFrame:
    """Which attempts consume their one-time token: the first valid attempt wins.

    reason, first that applies: no_token; used (stored used_at at or before ts,
    or consumed by an earlier attempt); expired (ts at or after expiry, or
    before creation); redeemed.  The winning attempt per token is found with
    one aggregation, then joined back.
    """
    tok = one_time_tokens.select(
        F.col("token_id"), F.col("kind").alias("_kind"), F.col("account_id"),
        F.col("token_hash").alias("_hash"), F.col("expires_at").alias("_exp"),
        F.col("used_at").alias("_used"), F.col("created_at").alias("_created"),
    )
    a = attempts.withColumn("_h", F.when(F.col("raw_token").isNotNull(), F.sha2(F.col("raw_token"), 256)))
    joined = a.join(tok, (F.col("_h") == F.col("_hash")) & (F.col("kind") == F.col("_kind")), "left")
    stored_used = F.coalesce(F.col("_used") <= F.col("ts"), F.lit(False))
    expired = (F.col("ts") >= F.col("_exp")) | (F.col("ts") < F.col("_created"))
    candidate = F.col("token_id").isNotNull() & ~stored_used & ~F.coalesce(expired, F.lit(False))
    order = F.struct(F.col("ts").alias("t"), F.col("request_id").alias("r"))
    # Attempts with their tokens feed the winner aggregate and the result.
    joined = cut_lineage(joined.withColumn("_cand", candidate).withColumn("_order", order))
    winners = joined.where("_cand").groupBy("token_id").agg(F.min("_order").alias("_first"))
    out = joined.join(winners, "token_id", "left")
    after_winner = F.col("_first").isNotNull() & (F.col("_order") > F.col("_first"))
    reason = (
        F.when(F.col("token_id").isNull(), F.lit("no_token"))
        .when(stored_used | after_winner, F.lit("used"))
        .when(expired, F.lit("expired"))
        .otherwise(F.lit("redeemed"))
    )
    return out.select(
        "request_id", "kind", "token_id", "account_id",
        (reason == "redeemed").alias("redeemed"), reason.alias("reason"),
    )
