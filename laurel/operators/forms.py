"""Posted profile forms: decode them, judge them in order and apply them to the stored sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.ids import stable_id
from laurel.functions.text import empty_to_null, is_url, ws_trim
from laurel.operators.validation import DESCRIPTION_MAX, rule_errors

# The fields of each qualification form: title, issuer and link.
QUALIFICATION_FIELDS = {
    "degree": ("degree_name", "institution_name", "degree_url"),
    "certification": ("certification_name", "provider_name", "course_url"),
    "licence": ("licence_name", "awarding_body_name", "awarding_body_url"),
    "short_course": ("course_name", "provider_name", "course_url"),
}
OPERATIONS = ["add", "edit", "delete"]
JSON, URL_ENCODED = "application/json", "application/x-www-form-urlencoded"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def sent_fields(content_type: Column, body: Column) -> tuple[Column, Column]:
    """The fields of a form as an array of (name, value), and whether a JSON body is no object.

    Of a name sent twice, the value that counts comes first.  Other content
    types give no fields.
    """
    kind = F.lower(ws_trim(F.split_part(content_type, F.lit(";"), F.lit(1))))
    # Within brackets, anything after the object is an error or a second element.
    objects = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    told = F.when(F.size(objects) == 1, F.get(objects, 0))
    plain = lambda text: F.coalesce(F.try_url_decode(text), F.replace(text, F.lit("+"), F.lit(" ")))
    pair = lambda p: F.struct(
        plain(F.split_part(p, F.lit("="), F.lit(1))).alias("key"),
        plain(F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30)).otherwise("")).alias("value"),
    )
    fields = F.when(kind == JSON, F.reverse(F.map_entries(told))).when(kind == URL_ENCODED, F.transform(F.split(body, "&"), pair))
    return fields, F.coalesce((kind == JSON) & told.isNull(), F.lit(False))


def typed_date(text: Column) -> Column:
    """A real date written YYYY-MM-DD or YYYY/MM/DD, else NULL."""
    return F.when(text.rlike(r"^\d{4}(?:-\d\d-|/\d\d/)\d\d\z"), F.replace(text, F.lit("/"), F.lit("-")).try_cast("date"))


def read_forms(posts: DataFrame) -> DataFrame:
    """Posts with their fields typed, every rule that they break and their place in the order."""
    fields, malformed = sent_fields(F.col("content_type"), F.col("body"))
    sent = posts.withColumn("_fields", fields).withColumn("_malformed", malformed)
    value = lambda name: F.coalesce(F.get(F.filter("_fields", lambda f: f["key"] == name), 0)["value"], F.lit(""))

    def by_section(place: int) -> Column:
        found = F.lit("")
        for section, names in QUALIFICATION_FIELDS.items():
            found = F.when(F.col("section") == section, value(names[place])).otherwise(found)
        return found

    texts = {"title": by_section(0), "issuer": by_section(1), "url": by_section(2)}
    texts |= {n: value(n) for n in ("completion_date", "employer_name", "job_title", "start_date", "end_date", "is_current_role", "description")}
    read = sent.select("*", F.struct(*(c.alias(n) for n, c in texts.items())).alias("_sent")).drop("_fields")
    job = F.col("section") == "employment"
    blank = lambda name: ws_trim(f"_sent.{name}") == ""
    bad_date = lambda name: (F.col(f"_sent.{name}") != "") & typed_date(F.col(f"_sent.{name}")).isNull()
    errors = rule_errors(
        ("name_required", F.when(job, blank("employer_name")).otherwise(blank("title"))),
        ("title_required", job & blank("job_title")),
        ("url_invalid", ~job & (F.col("_sent.url") != "") & ~is_url(ws_trim("_sent.url"))),
        ("date_invalid", F.when(job, bad_date("start_date") | bad_date("end_date")).otherwise(bad_date("completion_date"))),
        ("description_too_long", job & (F.length(ws_trim("_sent.description")) > DESCRIPTION_MAX)),
    )
    return read.select("*", errors.alias("_errors"), F.struct("ts", "post_id").alias("_at"))


def judge_forms(posts: DataFrame, profiles: DataFrame, qualifications: DataFrame, employment: DataFrame) -> DataFrame:
    """Decide every post as if the posts were handled one by one in the order of (ts, post_id).

    Only deletes change what later posts may do, and every permitted delete
    succeeds, so the first one of an entry, an aggregate, decides about all
    others of that entry.  Outcomes, the first that applies: malformed,
    unknown_form, no_profile (an add), forbidden (an edit or delete of an entry
    that is missing, deleted before or another's), invalid, applied.
    """
    own = profiles.groupBy("account_id").agg(F.min("profile_id").alias("_profile"))
    entries = qualifications.select("entry_id", "profile_id", "section").unionByName(
        employment.select("entry_id", "profile_id", F.lit("employment").alias("section"))
    )
    stored = entries.groupBy(F.col("entry_id").alias("_entry"), "section").agg(F.min("profile_id").alias("_holder"))
    job = F.col("section") == "employment"
    forms = read_forms(posts).withColumn("_entry", F.when(job, F.col("employment_id")).otherwise(F.col("qualification_id")))
    forms = forms.join(own, "account_id", "left").join(stored, ["_entry", "section"], "left")
    known = F.coalesce(F.col("section").isin(*QUALIFICATION_FIELDS, "employment") & F.col("op").isin(OPERATIONS), F.lit(False))
    allowed = F.coalesce(F.col("_holder") == F.col("_profile"), F.lit(False))
    deletes = forms.where(~F.col("_malformed") & known & allowed & (F.col("op") == "delete"))
    first = deletes.groupBy("_entry", "section").agg(F.min("_at").alias("_deleted"))
    forms = forms.join(first, ["_entry", "section"], "left")
    add = F.col("op") == "add"
    outcome = (
        F.when(F.col("_malformed"), "malformed")
        .when(~known, "unknown_form")
        .when(add & F.col("_profile").isNull(), "no_profile")
        .when(~add & (~allowed | F.coalesce(F.col("_deleted") < F.col("_at"), F.lit(False))), "forbidden")
        .when((F.col("op") != "delete") & (F.size("_errors") > 0), "invalid")
        .otherwise("applied")
    )
    judged = forms.withColumn("outcome", outcome)
    errors = F.when(F.col("outcome") == "invalid", F.col("_errors")).otherwise(F.array().cast("array<string>"))
    current = F.when((F.col("outcome") == "applied") & job & (F.col("op") != "delete"), F.col("_sent.is_current_role") == "on")
    return judged.withColumn("errors", errors).withColumn("is_current", current)


def apply_forms(judged: DataFrame, qualifications: DataFrame, employment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sections after all applied posts of judge_forms: (qualifications, employment).

    An edit replaces the whole entry, so an optional field left out becomes
    NULL.  An added entry gets an id made from its post, and posts whose entry
    is stored already add nothing: applying the same posts again changes nothing.
    """
    text = lambda name: empty_to_null(ws_trim(f"_sent.{name}"))
    day = lambda name: typed_date(F.col(f"_sent.{name}"))
    qualification = {"title": text("title"), "issuer": text("issuer"), "url": text("url"), "completion_date": day("completion_date")}
    role = {
        "employer_name": text("employer_name"), "job_title": text("job_title"), "start_date": day("start_date"), "end_date": day("end_date"),
        "is_current_role": F.col("is_current"), "description": text("description"),
    }
    applied, job = judged.where("outcome = 'applied'"), F.col("section") == "employment"

    def changed(entries: DataFrame, posts: DataFrame, fields: dict[str, Column], shared: list[str]) -> DataFrame:
        row = F.struct(*(c.alias(n) for n, c in fields.items()))
        last = posts.where("op != 'add'").groupBy(F.col("_entry").alias("entry_id"), *shared).agg(
            F.max_by(row, "_at").alias("_new"), F.max(F.col("op") == "delete").alias("_gone")
        )
        kept = entries.join(last, ["entry_id", *shared], "left").where(~F.coalesce("_gone", F.lit(False)))
        kept = kept.select(*(F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in fields else c for c in entries.columns))
        added = posts.where("op = 'add'").select(
            stable_id("form_post", "post_id").alias("entry_id"), F.col("_profile").alias("profile_id"), *shared, *(c.alias(n) for n, c in fields.items())
        )
        new = added.dropDuplicates(["entry_id"]).join(entries.select("entry_id"), "entry_id", "left_anti")
        return kept.unionByName(new.select(*kept.columns))

    return changed(qualifications, applied.where(~job), qualification, ["section"]), changed(employment, applied.where(job), role, [])
