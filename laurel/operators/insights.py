"""Careers, curriculum and auction engagement: what members go on to do.

Text is grouped ignoring case and accents; each group shows its smallest
spelling by code point.  Pairs are formed only within one member's own entries,
so a popular programme or title never meets itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.text import binary, folded, url_path, ws_trim
from laurel.operators.auction import month_of
from laurel.operators.profiles import eligible_members
from laurel.session import cut_lineage

SKILL_SECTIONS = ["certification", "short_course"]
SPREAD = 32  # tasks that may share one job title


def members_entries(accounts: DataFrame, profiles: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries of eligible members, with their account_id."""
    members = eligible_members(accounts, profiles).select("profile_id", "account_id")
    return entries.join(members, "profile_id")


def spellings(entries: DataFrame, title: str, name: str, *within: str) -> DataFrame:
    """The spelling shown for each folded title: (*within, <name>_key, name)."""
    return entries.groupBy(*within, folded(title).alias(f"{name}_key")).agg(F.min(binary(title)).alias(name))


def _share(part: str, whole: str) -> Column:
    return (F.col(part) / F.col(whole)).cast("double").alias("share")


def programme_outcomes(
    accounts: DataFrame, profiles: DataFrame, qualifications: DataFrame, employment: DataFrame
) -> DataFrame:
    """Current job titles of each degree programme's graduates.

    Graduates without a current role form their programme's row with a null sector.
    Columns: programme, sector, members, graduates, share.
    """
    degrees = members_entries(accounts, profiles, qualifications.where(F.col("section") == "degree"))
    roles = members_entries(accounts, profiles, employment.where("is_current_role"))
    studied = degrees.select("account_id", folded("title").alias("programme_key")).distinct()
    works = roles.select("account_id", folded("job_title").alias("sector_key")).distinct()
    members = studied.join(works, "account_id", "left").groupBy("programme_key", "sector_key").agg(
        F.count("*").alias("members")
    )
    return (
        members.join(studied.groupBy("programme_key").agg(F.count("*").alias("graduates")), "programme_key")
        .join(spellings(degrees, "title", "programme"), "programme_key")
        .join(spellings(roles, "job_title", "sector"), "sector_key", "left")
        .select("programme", "sector", "members", "graduates", _share("members", "graduates"))
    )


def skills_gap(accounts: DataFrame, profiles: DataFrame, qualifications: DataFrame) -> DataFrame:
    """Certifications and short courses that graduates completed after their degree.

    A member graduates from a programme on its earliest completion date; entries
    without a date do not count.
    Columns: programme, section, skill, members, graduates, share.
    """
    dated = members_entries(accounts, profiles, qualifications.where(F.col("completion_date").isNotNull()))
    degrees = dated.where(F.col("section") == "degree")
    skills = dated.where(F.col("section").isin(SKILL_SECTIONS))
    graduated = degrees.groupBy("account_id", folded("title").alias("programme_key")).agg(
        F.min("completion_date").alias("graduated")
    )
    learned = skills.groupBy("account_id", "section", folded("title").alias("skill_key")).agg(
        F.max("completion_date").alias("learned")
    )
    members = (
        graduated.join(learned, "account_id").where("learned > graduated")
        .groupBy("programme_key", "section", "skill_key").agg(F.count("*").alias("members"))
    )
    return (
        members.join(graduated.groupBy("programme_key").agg(F.count("*").alias("graduates")), "programme_key")
        .join(spellings(degrees, "title", "programme"), "programme_key")
        .join(spellings(skills, "title", "skill", "section"), ["section", "skill_key"])
        .select("programme", "section", "skill", "members", "graduates", _share("members", "graduates"))
    )


def career_pathways(accounts: DataFrame, profiles: DataFrame, employment: DataFrame) -> DataFrame:
    """How often members move from one job title to the next, and after how many days.

    A profile's first job is a move from null.
    Columns: from_title, to_title, moves, members, avg_days.
    """
    jobs = members_entries(accounts, profiles, employment.where(F.col("start_date").isNotNull()))
    career = Window.partitionBy("profile_id").orderBy("start_date", "entry_id")
    moves = jobs.select(
        "account_id",
        folded(F.lag("job_title").over(career)).alias("from_key"),
        folded("job_title").alias("to_key"),
        F.date_diff("start_date", F.lag("start_date").over(career)).alias("days"),
    )
    counted = moves.groupBy("from_key", "to_key").agg(
        F.count("*").alias("moves"), F.count_distinct("account_id").alias("members"), F.avg("days").alias("avg_days")
    )
    return (
        counted.join(spellings(jobs, "job_title", "to"), "to_key")
        .join(spellings(jobs, "job_title", "from"), "from_key", "left")
        .select(F.col("from").alias("from_title"), F.col("to").alias("to_title"), "moves", "members", "avg_days")
    )


def bidder_retention(bids: DataFrame, bid_cycles: DataFrame) -> DataFrame:
    """How many members who first bid in a month bid again in each later month.

    Columns: cohort_month, months_later, bidders, cohort_size, share.
    """
    dated = bids.select("cycle_id", "account_id").join(
        bid_cycles.select("cycle_id", month_of("cycle_date").alias("month")), "cycle_id"
    )
    active = dated.groupBy("account_id").agg(F.collect_set("month").alias("months"))
    cohorts = active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counted = cohorts.groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("bidders"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("bidders"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "bidders", "cohort_size", _share("bidders", "cohort_size")
    )


def skill_suggestions(
    accounts: DataFrame, profiles: DataFrame, qualifications: DataFrame, employment: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` skills that people in a member's jobs most often have and the member lacks.

    A skill's score is the largest share of a job's people who have it.  Of a
    job's skills in order, a member who has n can only be shown the first n + k,
    so no member meets all skills of a job; people of a popular job are spread
    over SPREAD tasks.  Columns: account_id, position, section, skill, score.
    """
    entries = members_entries(
        accounts, profiles, qualifications.where(F.col("section").isin(SKILL_SECTIONS) & F.col("title").isNotNull())
    ).withColumn("title", ws_trim("title"))
    has = entries.select("account_id", "section", folded("title").alias("skill_key")).distinct().join(
        spellings(entries, "title", "skill", "section"), ["section", "skill_key"]
    ).select("account_id", "section", "skill")
    works = members_entries(accounts, profiles, employment.where("is_current_role AND job_title IS NOT NULL")).select(
        "account_id", folded(ws_trim("job_title")).alias("job")
    ).distinct()
    held = has.groupBy("account_id").agg(F.count("*").alias("held"))
    members = works.join(held, "account_id", "left").withColumn("reach", F.coalesce("held", F.lit(0)) + k)
    jobs = members.groupBy("job").agg(F.count("*").alias("people"), F.max("reach").alias("furthest"))
    shares = works.join(has, "account_id").groupBy("job", "section", "skill").agg(F.count("*").alias("holders")).join(
        jobs, "job"
    ).withColumn("score", F.col("holders") / F.col("people"))
    best_first = [F.desc("score"), "section", "skill"]
    ranked = shares.withColumn("rank", F.row_number().over(Window.partitionBy("job").orderBy(*best_first))).where("rank <= furthest")
    shown = ranked.select("job", "rank", "section", "skill", "score", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    offered = members.withColumn("part", F.pmod(F.hash("account_id"), F.lit(SPREAD))).join(shown, ["job", "part"]).where("rank <= reach")
    lacking = offered.join(has, ["account_id", "section", "skill"], "left_anti").groupBy("account_id", "section", "skill").agg(
        F.max("score").alias("score")
    )
    place = F.row_number().over(Window.partitionBy("account_id").orderBy(*best_first))
    return lacking.withColumn("position", place).where(F.col("position") <= k).select(
        "account_id", "position", "section", "skill", "score"
    )


FEATURED_PATH = "/api/featured-alumni"


def feature_reach(log: DataFrame, featured: DataFrame) -> DataFrame:
    """How often, by how many clients and at what cost per view each featured graduate was shown.

    ``log`` is the API's request log.  A view is a successful read of the featured
    graduate on the feature's day.  Features outside the days of the log are left out.
    Columns: featured_date, account_id, winning_bid_amount, views, api_keys,
    addresses, top_key_share, cost_per_view.
    """
    is_view = (
        (F.col("http_method") == "GET") & (url_path("endpoint_accessed") == FEATURED_PATH) & (F.col("response_status_code") == 200)
    )
    # One row per day and client: read for the log's first and last day, then for the views.
    clients = cut_lineage(
        log.groupBy(F.to_date("created_at").alias("featured_date"), "api_token_id", "ip_address").agg(F.count_if(is_view).alias("n"))
    )
    first, last = clients.agg(F.min("featured_date"), F.max("featured_date")).first()
    viewers = clients.where("n > 0")
    keys = viewers.groupBy("featured_date", "api_token_id").agg(F.sum("n").alias("n")).groupBy("featured_date").agg(
        F.sum("n").alias("views"),
        F.count("api_token_id").alias("api_keys"),
        F.max(F.when(F.col("api_token_id").isNotNull(), F.col("n"))).alias("busiest"),
    )
    addresses = viewers.select("featured_date", "ip_address").distinct().groupBy("featured_date").agg(
        F.count("ip_address").alias("addresses")
    )
    none = F.lit(0).cast("long")
    return (
        featured.where(F.col("featured_date").between(F.lit(first), F.lit(last)))
        .join(keys, "featured_date", "left").join(addresses, "featured_date", "left")
        .select(
            "featured_date", "account_id", "winning_bid_amount",
            *[F.coalesce(F.col(c), none).alias(c) for c in ("views", "api_keys", "addresses")],
            (F.col("busiest") / F.col("views")).alias("top_key_share"),
            (F.col("winning_bid_amount").cast("double") / F.col("views")).alias("cost_per_view"),
        )
    )
