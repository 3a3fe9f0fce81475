"""Profile forms against a model that handles them one by one; deletes that cascade from any table."""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import parse_qsl

import pytest

from laurel.operators import forms
from laurel.plans.intake import profile_form_intake
from laurel.plans.maintenance import retention_purge
from laurel.schemas import DEPENDENTS, SCHEMAS
from laurel.sources.sinks import read_snapshot
from laurel.sources.tables import load_tables

LINK = re.compile(r"(https?://)?([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}(:[0-9]{1,5})?([/?#]\S*)?")


def decode(content_type: str | None, body: str | None) -> dict | None:
    """The fields sent, or None for a JSON type without an object."""
    kind = (content_type or "").split(";")[0].strip().lower()
    if kind == "application/json":
        try:
            told = json.loads(body or "")
        except ValueError:
            return None
        return {k: "" if v is None else v if isinstance(v, str) else json.dumps(v) for k, v in told.items()} if isinstance(told, dict) else None
    return dict(reversed(parse_qsl(body or "", keep_blank_values=True))) if kind == "application/x-www-form-urlencoded" else {}


def bad_date(text: str) -> bool:
    if not text:
        return False
    try:
        return not re.fullmatch(r"\d{4}(-\d\d-|/\d\d/)\d\d", text) or not dt.date.fromisoformat(text.replace("/", "-"))
    except ValueError:
        return True


def one_by_one(posts, profiles, qualifications, employment):
    """Outcome of every post, and both sections as {entry_id: fields} afterwards."""
    own = {p["account_id"]: p["profile_id"] for p in profiles}
    sections = {("employment", e["entry_id"]): (e["profile_id"], (e["employer_name"], e["start_date"], e["is_current_role"])) for e in employment}
    sections |= {(q["section"], q["entry_id"]): (q["profile_id"], (q["title"], q["issuer"], q["completion_date"])) for q in qualifications}
    outcomes = {}
    for post in sorted(posts, key=lambda p: (p["ts"], p["post_id"])):
        sent, section, op, errors, current = decode(post["content_type"], post["body"]), post["section"], post["op"], [], None
        job, profile = section == "employment", own.get(post["account_id"])
        entry = (section, post["employment_id"] if job else post["qualification_id"])
        if sent is None:
            outcome = "malformed"
        elif section not in (*forms.QUALIFICATION_FIELDS, "employment") or op not in ("add", "edit", "delete"):
            outcome = "unknown_form"
        elif op == "add" and profile is None:
            outcome = "no_profile"
        elif op != "add" and (profile is None or sections.get(entry, (None,))[0] != profile):
            outcome = "forbidden"
        else:
            get = lambda name: sent.get(name, "")
            names = ("employer_name",) if job else forms.QUALIFICATION_FIELDS[section]
            if op != "delete":
                errors += ["name_required"] * (not get(names[0]).strip()) + ["title_required"] * (job and not get("job_title").strip())
                errors += ["url_invalid"] * (not job and get(names[2]) != "" and not LINK.fullmatch(get(names[2]).strip()))
                errors += ["date_invalid"] * any(bad_date(get(n)) for n in (("start_date", "end_date") if job else ("completion_date",)))
                errors += ["description_too_long"] * (job and len(get("description").strip()) > 2000)
            outcome = "invalid" if errors else "applied"
            if outcome == "applied" and op == "delete":
                del sections[entry]
            elif outcome == "applied":
                day = lambda name: dt.date.fromisoformat(get(name).replace("/", "-")) if get(name) else None
                current = get("is_current_role") == "on" if job else None
                fields = (get(names[0]).strip(), day("start_date"), current) if job else (get(names[0]).strip(), get(names[1]).strip() or None, day("completion_date"))
                sections[(section, f"new {post['post_id']}") if op == "add" else entry] = (profile, fields)
        outcomes[post["post_id"]] = (outcome, errors, current)
    return outcomes, sorted(((k[0], *v) for k, v in sections.items()), key=repr)


def stored_sections(tables):
    jobs = [("employment", e["profile_id"], (e["employer_name"], e["start_date"], e["is_current_role"])) for e in tables.employment.collect()]
    return sorted(jobs + [(q["section"], q["profile_id"], (q["title"], q["issuer"], q["completion_date"])) for q in tables.qualifications.collect()], key=repr)


def test_forms_equal_a_sequential_model(spark, small_dir, tmp_path):
    t, out = load_tables(spark, small_dir), str(tmp_path)
    names = ("form_posts", "profiles", "qualifications", "employment")
    outcomes, sections = one_by_one(*(t[n].collect() for n in names))
    found = profile_form_intake(spark, small_dir, output_dir=out).collect()
    assert {r["post_id"]: (r["outcome"], r["errors"], r["is_current"]) for r in found} == outcomes and len(found) == len(outcomes)
    assert len({o for o, *_ in outcomes.values()}) >= 5
    assert stored_sections(load_tables(spark, small_dir, published=out)) == sections
    assert read_snapshot(spark, out, "refused_posts").count() == sum(o != "applied" for o, *_ in outcomes.values())
    profile_form_intake(spark, small_dir, output_dir=out)  # the same posts again
    assert stored_sections(load_tables(spark, small_dir, published=out)) == sections


@pytest.mark.parametrize("body, malformed", [
    ('{"course_name": "x"}', False), (' {"a": null, "course_name": "x"} ', False), ('{"course_name": "x"', True), ('{"course_name": "x"} y', True),
    ('{"a": 1}, {"b": 2}', True), ("[]", True), ("null", True), ('"x"', True), ("", True), (None, True),
])
def test_json_bodies(spark, body, malformed):
    """Made-up bodies, some cut off or with text behind them."""
    at = dt.datetime(2026, 1, 5)
    post = spark.createDataFrame([(1, at, at, 1, "short_course", "add", None, None, "Application/JSON; charset=utf-8", body)], SCHEMAS["form_posts"])
    row = forms.read_forms(post).select("_malformed", "_sent.title").first()
    assert tuple(row) == (malformed, "" if malformed else "x")


def test_purge_leaves_no_reference_behind(spark, small_dir, tmp_path):
    out = str(tmp_path)
    before = load_tables(spark, small_dir)
    report = {r["table_name"]: r for r in retention_purge(spark, small_dir, output_dir=out).collect()}
    assert set(report) == set(DEPENDENTS) and report["bid_cycles"]["expired"] == 181
    after = load_tables(spark, small_dir, published=out)
    for name, (_, parents) in DEPENDENTS.items():
        row = report[name]
        assert row["expired"] + row["dependent"] + row["kept"] == before[name].count() and after[name].count() == row["kept"]
        for column, parent in parents.items():
            key = DEPENDENTS[parent][0]
            lost = before[parent].select(key).subtract(after[parent].select(key)).withColumnRenamed(key, column)
            assert after[name].join(lost, column, "left_semi").isEmpty(), (name, column)
    assert report["featured"]["dependent"] > 0 and report["api_tokens"]["dependent"] == 0
    again = retention_purge(spark, small_dir, output_dir=out).collect()
    assert all(r["expired"] == r["dependent"] == r["nulled"] == 0 for r in again)
