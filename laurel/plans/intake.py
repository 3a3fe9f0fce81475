"""Ready-made intake jobs: typed request parameters and uploaded-file scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.operators import forms, ingest
from laurel.session import cut_lineage, new_run_dir
from laurel.sources.sinks import publish_snapshots
from laurel.sources.tables import load_tables


def ingest_form_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed query-string parameters of every request, with rejects listed."""
    t = load_tables(spark, data_dir)
    return ingest.request_parameters(t.requests("url"))


def profile_form_intake(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take in the waiting profile forms and publish the new sections with the posts that were refused.

    With the same ``output_dir``, a later run starts from the sections published
    there, and the same posts change nothing again.  Returns the outcome of
    every post.
    """
    t = load_tables(spark, data_dir, published=output_dir)
    judged = cut_lineage(forms.judge_forms(t.form_posts, t.profiles, t.qualifications, t.employment))
    qualifications, employment = forms.apply_forms(judged, t.qualifications, t.employment)
    refused = judged.where("outcome != 'applied'").select(*t.form_posts.columns, "outcome", "errors")
    publish_snapshots(
        {"qualifications": qualifications, "employment": employment, "refused_posts": refused}, output_dir or new_run_dir(spark, "profile_form_intake")
    )
    return judged.select("post_id", "account_id", "section", "op", "outcome", "errors", "is_current")
