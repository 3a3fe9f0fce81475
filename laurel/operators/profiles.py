"""Member population, nested profile documents and the alumni directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.text import folded
from laurel.session import cut_lineage

QUALIFICATION_SECTIONS = {
    "degrees": "degree",
    "certifications": "certification",
    "licences": "licence",
    "short_courses": "short_course",
}
SECTION_ARRAYS = ["degrees", "certifications", "licences", "short_courses", "employment"]


def eligible_members(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profiles whose account is verified and active (NULL flags do not qualify).

    Columns: profile_id, account_id, full_name, email.
    """
    ok = accounts.where(
        F.coalesce(F.col("is_verified"), F.lit(False)) & F.coalesce(F.col("is_active"), F.lit(False))
    ).select("account_id", "full_name", "email")
    return profiles.select("profile_id", "account_id").join(ok, "account_id", "inner").select(
        "profile_id", "account_id", "full_name", "email"
    )


def profile_completeness(
    accounts: DataFrame, profiles: DataFrame, qualifications: DataFrame, employment: DataFrame
) -> DataFrame:
    """For every eligible member, the profile sections without any entry.

    Columns: profile_id, account_id, full_name, email, empty_sections (an empty
    array for a complete profile).
    """
    entries = qualifications.select("profile_id", "section").union(
        employment.select("profile_id", F.lit("employment"))
    )
    filled = entries.groupBy("profile_id").agg(F.collect_set("section").alias("_filled"))
    sections = F.array(*(F.lit(s) for s in ["degree", "certification", "licence", "short_course", "employment"]))
    missing = F.filter(sections, lambda s: ~F.coalesce(F.array_contains(F.col("_filled"), s), F.lit(False)))
    return (
        eligible_members(accounts, profiles)
        .join(filled, "profile_id", "left")
        .select("profile_id", "account_id", "full_name", "email", missing.alias("empty_sections"))
    )


def _qualification_struct() -> Column:
    return F.struct(
        F.col("entry_id"),
        F.col("title"),
        F.col("issuer"),
        F.col("url"),
        F.col("completion_date"),
    )


def _employment_struct() -> Column:
    return F.struct(
        F.col("entry_id"),
        F.col("employer_name"),
        F.col("job_title"),
        F.col("start_date"),
        F.col("end_date"),
        F.col("is_current_role"),
        F.col("description"),
    )


def section_arrays(
    qualifications: DataFrame, employment: DataFrame, profile_ids: DataFrame | None = None
) -> DataFrame:
    """Per profile_id the five section lists, each child table aggregated once.

    Qualifications become four arrays in a single aggregation (one pass, one
    shuffle on profile_id); employment is sorted by start_date descending with
    NULL dates last.  ``profile_ids`` (a one-column DataFrame) restricts the
    work to those profiles before any shuffle.
    """
    q = qualifications
    e = employment
    if profile_ids is not None:
        ids = profile_ids.select("profile_id").distinct()
        q = q.join(ids, "profile_id", "left_semi")
        e = e.join(ids, "profile_id", "left_semi")
    q_agg = q.groupBy("profile_id").agg(
        *[
            F.sort_array(
                F.collect_list(F.when(F.col("section") == section, _qualification_struct()))
            ).alias(name)
            for name, section in QUALIFICATION_SECTIONS.items()
        ]
    )
    keyed = F.struct(F.col("start_date").alias("k"), _employment_struct().alias("v"))
    e_agg = e.groupBy("profile_id").agg(
        F.transform(F.sort_array(F.collect_list(keyed), asc=False), lambda x: x["v"]).alias(
            "employment"
        )
    )
    return q_agg.join(e_agg, "profile_id", "full_outer")


def _empty_like(name: str, sample: DataFrame) -> Column:
    dtype = sample.schema[name].dataType
    return F.coalesce(F.col(name), F.array().cast(dtype))


def full_profiles(profiles: DataFrame, qualifications: DataFrame, employment: DataFrame) -> DataFrame:
    """One nested document per profile with its five section lists.

    Lists are empty, never NULL, when a profile has no entries.  Each child
    table is aggregated per profile first and joined once, so a profile's
    entries never multiply against each other.
    """
    arrays = section_arrays(qualifications, employment)
    base = profiles.select(
        "profile_id", "account_id", "biography", "linkedin_url", "profile_image_path"
    )
    joined = base.join(arrays, "profile_id", "left")
    return joined.select(
        "profile_id",
        "account_id",
        "biography",
        "linkedin_url",
        "profile_image_path",
        *[_empty_like(n, arrays).alias(n) for n in SECTION_ARRAYS],
    )


def featured_documents(
    featured: DataFrame,
    accounts: DataFrame,
    profiles: DataFrame,
    qualifications: DataFrame,
    employment: DataFrame,
) -> DataFrame:
    """The featured-graduate document of each given feature row.

    ``id`` is the feature's id.  Features whose account is missing give no
    row; an account without a profile gives NULL profile fields and empty
    lists.  Section lists are built only for the featured profiles.
    """
    feats = featured.select(
        F.col("feature_id").alias("id"), "account_id", "featured_date", "winning_bid_amount"
    )
    with_account = feats.join(
        accounts.select("account_id", "full_name", "email"), "account_id", "inner"
    )
    prof = profiles.select(
        "profile_id", "account_id", "biography", "linkedin_url", "profile_image_path"
    ).join(feats.select("account_id").distinct(), "account_id", "left_semi")
    arrays = section_arrays(qualifications, employment, prof.select("profile_id"))
    doc = (
        with_account.join(prof, "account_id", "left")
        .join(arrays, "profile_id", "left")
    )
    return doc.select(
        "id",
        "account_id",
        "featured_date",
        "full_name",
        "email",
        "biography",
        "linkedin_url",
        F.when(
            F.col("profile_image_path").isNotNull(),
            F.concat(F.lit("/"), F.col("profile_image_path")),
        ).alias("profile_image_url"),
        "winning_bid_amount",
        *[_empty_like(n, arrays).alias(n) for n in SECTION_ARRAYS],
    )


def featured_profile(
    featured: DataFrame,
    accounts: DataFrame,
    profiles: DataFrame,
    qualifications: DataFrame,
    employment: DataFrame,
    date: str,
) -> DataFrame:
    """The featured document of one date (no row when nobody is featured)."""
    day = featured.where(F.col("featured_date") == F.lit(date).cast("date"))
    return featured_documents(day, accounts, profiles, qualifications, employment)


def _leading_year(raw: str | None) -> int | None:
    """The year a directory filter asks for: its leading digits, else none."""
    import re

    if raw is None:
        return None
    m = re.match(r"\s*(\d+)", str(raw))
    return int(m.group(1)) if m else None


def member_directory(
    accounts: DataFrame,
    profiles: DataFrame,
    qualifications: DataFrame,
    employment: DataFrame,
    programme: str | None = None,
    sector: str | None = None,
    graduation_year: str | int | None = None,
    limit: int = 200,
) -> DataFrame:
    """The alumni directory: eligible members x degrees x current jobs.

    Filters (ignoring case and accents, empty ones ignored) apply to the
    joined rows; each touches one side only, so it is applied to that side
    before joining and a filtered side becomes an inner join.  Every member
    that survives contributes at least one row, so the first ``limit`` rows by
    name come from the ``limit`` smallest-named members: those are picked
    with a distributed top-k before any degree x job pairs are formed.
    """
    members = eligible_members(accounts, profiles)
    degrees = qualifications.where(F.col("section") == "degree").select(
        "profile_id",
        F.col("title").alias("degree_programme"),
        F.col("issuer").alias("institution_name"),
        "completion_date",
    )
    jobs = employment.where(F.col("is_current_role") == F.lit(True)).select(
        "profile_id", "job_title", F.col("employer_name").alias("current_employer")
    )
    degree_filtered = False
    if programme is not None and str(programme) != "":
        degrees = degrees.where(folded("degree_programme") == folded(F.lit(str(programme))))
        degree_filtered = True
    year = _leading_year(graduation_year) if graduation_year not in (None, "") else None
    if year is not None:
        degrees = degrees.where(F.year("completion_date") == F.lit(year))
        degree_filtered = True
    job_filtered = False
    if sector is not None and str(sector) != "":
        jobs = jobs.where(folded("job_title") == folded(F.lit(str(sector))))
        job_filtered = True

    candidates = members
    if degree_filtered:
        candidates = candidates.join(degrees.select("profile_id"), "profile_id", "left_semi")
    if job_filtered:
        candidates = candidates.join(jobs.select("profile_id"), "profile_id", "left_semi")
    # The first members by name (at most ``limit`` rows) are read three times.
    first = cut_lineage(candidates.orderBy("full_name", "account_id").limit(limit))

    rows = (
        first.join(profiles.select("profile_id", "biography", "linkedin_url", "profile_image_path"),
                   "profile_id", "inner")
        .join(degrees.join(first.select("profile_id"), "profile_id", "left_semi"),
              "profile_id", "inner" if degree_filtered else "left")
        .join(jobs.join(first.select("profile_id"), "profile_id", "left_semi"),
              "profile_id", "inner" if job_filtered else "left")
        .dropDuplicates(
            ["account_id", "degree_programme", "institution_name", "completion_date",
             "job_title", "current_employer"]
        )
    )
    return rows.orderBy("full_name", "account_id").limit(limit).select(
        F.col("account_id").alias("id"),
        "full_name",
        "biography",
        "linkedin_url",
        "profile_image_path",
        "degree_programme",
        "institution_name",
        F.year("completion_date").cast("int").alias("graduation_year"),
        F.col("job_title").alias("current_position"),
        F.col("job_title").alias("current_sector"),
        "current_employer",
    )
