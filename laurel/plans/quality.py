"""Ready-made data-quality jobs: each splits a table into accepted and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.operators import validation
from laurel.session import new_run_dir
from laurel.sources.sinks import publish_snapshots, read_snapshot
from laurel.sources.tables import load_tables

# The university's email domain.
UNIVERSITY_DOMAIN = "alumni.example"


def _split_and_publish(spark, job: str, table: str, df: DataFrame, errors, keys: list[str], output_dir) -> DataFrame:
    accepted, quarantined = validation.split_accepted(df, errors)
    root = output_dir or new_run_dir(spark, job)
    publish_snapshots({f"{table}_accepted": accepted, f"{table}_quarantined": quarantined}, root)
    return read_snapshot(spark, root, f"{table}_quarantined").select(*keys, "errors")


def validate_account_records(
    spark: SparkSession, data_dir: str, domain: str = UNIVERSITY_DOMAIN, output_dir: str | None = None
) -> DataFrame:
    t = load_tables(spark, data_dir)
    return _split_and_publish(
        spark, "validate_account_records", "accounts", t.accounts,
        validation.account_record_errors(domain), ["account_id"], output_dir,
    )


def validate_profiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = load_tables(spark, data_dir)
    return _split_and_publish(
        spark, "validate_profiles", "profiles", t.profiles, validation.profile_errors(), ["profile_id"], output_dir
    )


def validate_qualifications(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = load_tables(spark, data_dir)
    return _split_and_publish(
        spark, "validate_qualifications", "qualifications", t.qualifications,
        validation.qualification_errors(), ["entry_id", "section"], output_dir,
    )


def validate_employment(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = load_tables(spark, data_dir)
    return _split_and_publish(
        spark, "validate_employment", "employment", t.employment, validation.employment_errors(),
        ["entry_id"], output_dir,
    )


def validate_auth_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every sign-in form post of the request log (codes only)."""
    t = load_tables(spark, data_dir)
    requests = t.requests("http_method", "url", "form_email", "form_token", "password_ok")
    return validation.validate_auth_forms(validation.sign_in_forms(requests))
