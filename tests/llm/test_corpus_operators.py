"""The corpus operators on small rows made up here, against brute force or an exact round trip.

Every text, address, number and secret below is invented for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laurel.llm import language, licenses, mixing, neardup, packing, pii, quality, queries, topk, toxicity, warc

DOCS = "doc_id long, text string, source string, lang string, doc string, kept boolean"  # two names clash on purpose


def prose(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def docs_of(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, None, "x", None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, a long one, repeated rows, null keys and sources."""
    long_text = prose(random.Random(3), 30_000)
    rows = [(1, None, "a", "en", "x", True), (2, "", None, None, None, None), (3, long_text, "a", "en", "x", False),
            (3, long_text, "a", "en", "x", False), (None, "One two.", "b", None, "x", None), (5, " \n\t ", "b", "de", "x", None)]
    return spark.createDataFrame(rows, DOCS)


def test_poisson_copies_follow_their_mean(spark):
    cdf = np.array(mixing.poisson_cdf(3.0))
    assert abs(cdf[0] - np.exp(-3)) < 1e-12 and abs(cdf[-1] - 1) < 1e-12
    assert mixing.poisson_cdf(2000.0)[-1] == pytest.approx(1)
    docs = docs_of(spark, ["abcd"] * 3000).withColumn("source", F.when(F.col("doc_id") < 2000, "big").otherwise("small"))
    mixed = mixing.mix_sources(docs, weights={"big": 1, "small": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("doc.source").count().collect()}
    assert abs(counts["big"] - 1500) < 150 and abs(counts["small"] - 1500) < 150
    again = {(r[0], r[1]) for r in mixing.mix_sources(docs, weights={"big": 1, "small": 1}).select("doc.doc_id", "copy").collect()}
    assert again == {(r[0], r[1]) for r in mixed.select("doc.doc_id", "copy").collect()}


def test_mixing_odd_rows(spark, odd_docs):
    mixed = mixing.mix_sources(odd_docs, epochs=30.0)
    assert {r[0] for r in mixed.select("doc.doc_id").collect()} == {1, 2, 3, None, 5}
    assert mixed.select("doc.*").columns == odd_docs.columns
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def slow_repeats(words):
    grams = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    return len({i + k for i in range(len(words) - 7) if grams[tuple(words[i : i + 8])] > 1 for k in range(8)})


def test_repeated_words_against_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))]
        assert quality.repeated_words(words) == slow_repeats(words)


def test_text_statistics():
    assert quality.text_statistics("éa #b\n#b\n#b\n \n\n x")[:5] == [5, 10, 3, 1, 0]
    assert quality.text_statistics(None) == [0] * 8


def test_quality_rejects_anomalies(spark, odd_docs):
    rng = random.Random(2)
    good = [prose(rng, rng.randint(40, 200)) for _ in range(300)]
    bad = [" ".join(w + "#$" for w in prose(rng, 80).split()) for _ in range(40)]
    docs = docs_of(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    judged = quality.judge_quality(docs, labels.where("doc_id % 2 = 0"))
    kept = {r[0] for r in judged.where("quality.kept").select("doc.doc_id").collect()}
    assert len(kept & set(range(300))) >= 290 and not kept & set(range(300, 340))
    odd = quality.judge_quality(odd_docs, labels.limit(0)).select("doc.doc_id", "quality.*").collect()
    assert [r["kept"] for r in odd] == [r["doc_id"] == 3 for r in odd]


def test_licenses(spark, odd_docs):
    rng = random.Random(4)
    texts = [prose(rng, 300) + "\nRELEASED under the *MIT* license! " + prose(rng, 50), prose(rng, 100),
             "Licensed under the Apache License, Version 2.0. " + prose(rng, 9)]
    long_notice = licenses.NOTICES[2][1].split()
    texts.append(prose(rng, 77) + " " + " ".join(long_notice[:-1]) + " " + prose(rng, 77))
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(docs_of(spark, texts)).collect()}
    assert found == {(0, "MIT"), (2, "Apache-2.0"), (3, "MIT")}
    assert licenses.scan_licenses(odd_docs).count() == 0
    with pytest.raises(ValueError):
        licenses.scan_licenses(odd_docs, [("X", "too short")])


def test_license_wordings(spark):
    """Usual wordings are found, and only the license that they name."""
    header = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    bsd = "Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    cases = [
        ("Distributed under the MIT License", "MIT"), ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("shared under a CC BY-SA 4.0 license", "CC-BY-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        (header.format("General Public License", "3"), "GPL-3.0"), (header.format("General Public License", "2"), "GPL-2.0"),
        (header.format("Lesser General Public License", "3"), "LGPL-3.0"), (header.format("Lesser General Public License", "2.1"), "LGPL-2.1"),
        (header.format("Affero General Public License", "3"), "AGPL-3.0"), ("under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"), ("released under the terms of the GNU GPL v3", "GPL-3.0"),
        ("made available under the terms of the Eclipse Public License v. 2.0", "EPL-2.0"), ("It is released under the ISC License.", "ISC"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
        (bsd.format(""), "BSD-2-Clause"), (bsd.format("3. Neither the name of the copyright holder may be used. "), "BSD-3-Clause"),
    ]
    rng = random.Random(14)
    texts = [f"{prose(rng, 60)}\n{notice}\n{prose(rng, 60)}" for notice, _ in cases]
    found = sorted((r["doc_id"], r["license"]) for r in licenses.scan_licenses(docs_of(spark, texts)).collect())
    assert found == [(i, license) for i, (_, license) in enumerate(cases)]


def test_search_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(300)}
    rows = [*vectors.items(), (7, vectors[7]), (900, None), (901, [1, None])]
    df = spark.createDataFrame(rows, "key long, vector array<bigint>")
    got = {(r[0], r[1]): (r[2], r[3]) for r in topk.search_top_k(df, F.col("key") % 10 == 0, k=5).collect()}
    for q in range(0, 300, 10):
        scored = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in scored]
    assert len(got) == 150
    few = topk.search_top_k(df.where("key < 3"), F.col("key") == 0, k=5)
    assert few.count() == 2 and topk.search_top_k(df.limit(0), F.col("key") == 0).count() == 0


def test_search_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 16)
    rng = np.random.default_rng(6)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(150)}
    df = spark.createDataFrame([(i, v, i, 0.5) for i, v in vectors.items()], "key long, vector array<bigint>, rank long, score double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in topk.search_top_k(df, F.col("key") % 3 == 0, k=4, pass_blocks=3).collect()}
    assert len(got) == 200
    for q in range(0, 150, 3):
        scored = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:4]
        assert [got[q, n + 1] for n in range(4)] == [(i, -s) for s, i in scored]


def test_sparse_postings_of_unequal_length():
    a, b = [np.array([1, 0, 2])], [np.array([3, 5]), np.array([0, 0, 4, 9])]
    score = topk.accumulate(topk.to_postings(np.array([0]), a), topk.to_postings(np.array([1, 2]), b))
    assert score.tolist() == [[3, 8]]


def test_languages(spark, odd_docs):
    rng = random.Random(6)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгде"}
    rows = [(i, prose(rng, 60, letters[lang]), "s", lang, "x", None) for i, lang in enumerate(list(letters) * 80)]
    docs = spark.createDataFrame(rows, DOCS)
    filters = language.fit_languages(docs.where("doc_id < 150"))
    found = language.identify_languages(docs, filters).where("doc.doc_id >= 150")
    right = found.where("lang_pred = doc.lang AND score BETWEEN 0 AND 1").count()
    assert right >= 0.97 * found.count()
    odd = {r[0]: r[1] for r in language.identify_languages(odd_docs, filters).select("doc.doc_id", "lang_pred").collect()}
    assert odd[1] == odd[2] == odd[5] == "und" != odd[3]
    nothing = language.fit_languages(docs.limit(0))
    assert {r[0] for r in language.identify_languages(odd_docs, nothing).select("lang_pred").collect()} == {"und"}


def test_languages_of_one_frequent_text_each(spark):
    """However often its only text repeats, every language is learnt."""
    rng = random.Random(21)
    texts = {f"l{i}": prose(rng, 40, "abcdefghijklmnopqrstuvwxyz"[3 * i : 3 * i + 5]) for i in range(8)}
    rows = spark.createDataFrame(list(texts.items()), "lang string, text string")
    filters = language.fit_languages(rows.join(spark.range(8000), how="cross").select("lang", "text"), rows_per_language=100)
    assert filters.languages == sorted(texts) and filters.identify(list(texts.values()))[0] == list(texts)


def test_more_languages_than_a_word_has_bits(spark):
    rng = random.Random(15)
    letters = {f"l{i:02}": "".join(chr(0x4E00 + 8 * i + k) for k in range(8)) for i in range(70)}
    rows = [(i, prose(rng, 60, letters[lang]), "s", lang, "x", None) for i, lang in enumerate(list(letters) * 6)]
    docs = spark.createDataFrame(rows, DOCS)
    found = language.identify_languages(docs, language.fit_languages(docs.where("doc_id < 350"))).where("doc.doc_id >= 350")
    assert found.where("lang_pred = doc.lang").count() == 70


def shingle_set(text, n):
    words = (text or "").lower().split(" ") if (text or "").strip() else []
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("tile", [128, 8])
def test_near_duplicates_against_brute_force(spark, monkeypatch, tile):
    """Small tiles send the large group through the second comparison."""
    monkeypatch.setattr(neardup, "TILE", tile)
    rng = random.Random(8)
    base, texts = prose(rng, 150).split(), []
    for i in range(70):
        copy = list(base)
        for _ in range(i % 9):
            copy[rng.randrange(150)] = prose(rng, 1)
        texts.append(" ".join(copy))
    texts += [prose(rng, 40) for _ in range(20)]
    texts += [texts[3], texts[75], None, "", "one two", "ONE two"]
    sets = [shingle_set(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest number until nothing changes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = neardup.group_duplicates(docs_of(spark, texts), 3, 85).collect()
    assert {r["doc_id"]: r["component"] for r in rows} == dict(enumerate(group))
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r["kept"] == (r["doc_id"] == r["component"]) for r in rows)


def test_near_duplicates_odd_rows(spark, odd_docs):
    rows = neardup.group_duplicates(odd_docs).collect()
    assert len(rows) == 6 and all(r["kept"] for r in rows)
    assert neardup.group_duplicates(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Null and repeated doc_ids neither take other rows along nor save copies."""
    rng = random.Random(16)
    texts = [prose(rng, 50) for _ in range(6)]
    ids = [(1, 0), (None, 0), (None, 1), (2, 2), (2, 0), (2, 3), (3, 4), (3, 4), (None, 5), (None, 5)]
    docs = spark.createDataFrame([(i, texts[t], "s", None, "x", None) for i, t in ids], DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)


def test_near_duplicates_join_without_broadcasts(spark, monkeypatch, capsys):
    """What grows with the corpus stays out of the driver's memory, however small Spark takes it to be."""
    rng = random.Random(17)
    texts = [prose(rng, 50) for _ in range(6)]
    keep = neardup.stored

    def explained(df, job):
        df.explain()
        return keep(df, job)

    monkeypatch.setattr(neardup, "stored", explained)
    found = neardup.group_duplicates(docs_of(spark, [*texts, texts[0], texts[1] + " more"]))
    found.explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") > 5 and "BroadcastHashJoin" not in plans
    assert {r["doc_id"]: r["component"] for r in found.collect()} == {**{i: i for i in range(6)}, 6: 0, 7: 1}


def test_large_groups_join_without_broadcasts(spark, monkeypatch, capsys):
    """Neither do the classes of groups that span many tiles pass through the driver."""
    links = [(i, i + 1) for i in range(0, 40, 2)] + [(i, i + 2) for i in range(0, 20, 2)]

    def linked(group):
        names = group["class"].tolist()
        return lambda row, others: np.array([(names[row], names[o]) in links or (names[o], names[row]) in links for o in others], bool)

    keep = neardup.stored

    def explained(df, job):
        df.explain()
        return keep(df, job)

    monkeypatch.setattr(neardup, "stored", explained)
    members = spark.range(41).selectExpr("7L AS group", "id AS class")
    found = neardup.connect(members, spark.range(41).withColumnRenamed("id", "class"), linked, tile=4)
    plans = capsys.readouterr().out
    assert "main" in plans and "BroadcastHashJoin" not in plans
    assert {r["class"]: r["component"] for r in found.collect()} == {i: 0 if i < 22 else i - i % 2 for i in range(40)}


def test_near_duplicate_query_joins_classes_without_broadcasts(spark, tmp_path, capsys):
    rng = random.Random(18)
    texts = [prose(rng, 40) for _ in range(3)]
    docs_of(spark, [*texts, texts[2], None]).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.group_near_duplicates(spark, str(tmp_path))
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == [(0, 38, 0, True), (1, 38, 1, True), (2, 38, 2, True), (3, 38, 2, False), (4, 0, 4, True)]


def test_close_signatures_always_meet():
    rng = np.random.default_rng(9)
    a = rng.integers(0, 2**16, (200, neardup.VALUES)).astype(np.uint16)
    b = a.copy()
    for row in b:
        row[rng.choice(neardup.VALUES, neardup.DISTANCE, replace=False)] ^= 1
    assert (neardup.index_keys(a) == neardup.index_keys(b)).any(1).all()


def test_archives_round_trip(spark):
    big = "<p>é" + "x" * 1500
    rows = [(1, "http://a.example/ \r\nX: y", big), (2, None, big), (3, "u", big + "!"), (4, "u", None), (5, "u", "tiny"), (6, "u", "tiny"), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(pages)
    for split in (50, 4 << 20):
        read = warc.read_archives(files, split).withColumn("page_id", warc.page_number("record_id")).collect()
        assert len(read) == len(rows)
        by_id = {r["page_id"]: r for r in read}
        assert by_id[1]["record_type"] == "revisit" and by_id[1]["refers_to"] == "<urn:page:2>"
        assert by_id[1]["payload_digest"] == by_id[2]["payload_digest"] and by_id[1]["payload_bytes"] == len(big.encode())
        for page, _, html in rows[1:]:
            assert by_id[page]["record_type"] == "response" and bytes(by_id[page]["payload"]) == (html or "").encode()
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_several_tasks_read_one_archive(spark):
    pages = spark.range(3000).selectExpr("id AS page_id", "'http://h.example/' AS url", "repeat(sha2(string(id), 512), 9) AS html")
    files = warc.write_archives(pages.coalesce(1))
    records = warc.read_archives(files, split_bytes=1 << 16).select("record_id", F.spark_partition_id().alias("task")).collect()
    assert len({r["record_id"] for r in records}) == len(records) == 3000 and len({r["task"] for r in records}) > 4


def test_reader_skips_damaged_bytes_and_chance_magic(tmp_path):
    records = [warc.record_bytes(i, "u", f"page {i}" * 50, None) for i in range(5)]
    noise = b"\x1f\x8b\x08 chance"
    path = tmp_path / "a.warc.gz"
    path.write_bytes(records[0] + records[1][:40] + noise + b"".join(records[2:]))
    with open(path, "rb") as source:
        found = [record for _, record in warc.read_range(source, 0, path.stat().st_size)]
    assert [r.split(b"urn:page:")[1][:1] for r in found] == [b"0", b"2", b"3", b"4"]


def test_ordinal_grades(spark, odd_docs):
    rng = random.Random(10)
    rows = []
    for i in range(900):
        grade = i % 3
        text = prose(rng, 30).split() + ["rude"] * (grade > 0) + ["vile"] * (grade > 1)
        rows.append((i, " ".join(text), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 600").select("doc_id", F.col("truth").alias("grade"))
    model = toxicity.fit_severity(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    graded = toxicity.grade_toxicity(docs.where("doc_id >= 600"), model)
    assert graded.where("grade = doc.truth").count() >= 285
    assert graded.where("toxic != (doc.truth > 0)").count() <= 6
    assert toxicity.grade_toxicity(odd_docs, model).where("toxic").count() == 0
    assert toxicity.grade_toxicity(odd_docs, toxicity.fit_severity(docs, labels.limit(0))).where("toxic").count() == 0


def test_surrogates_are_consistent_and_distinct(spark, odd_docs):
    texts = ["Mail ann.lee7@site.example or ANN.LEE7@site.example, host 10.20.30.40.", "ann.lee7@site.example! card 4111 1111 1111 1111 tel +1 (606) 555-7814",
             'token = "0123456789abcdef0123456789abcdef" Mrs. Jane Miller met Mr. Miller.', "no data in 12 words", None]
    texts += [f"at 10.0.{i // 250}.{i % 250}" for i in range(500)]
    out = pii.replace_personal_data(docs_of(spark, texts), "k").select("doc.*", "replaced").orderBy("doc_id").collect()
    clean = [r["text"] for r in out]
    assert [r["replaced"] for r in out][:5] == [3, 3, 3, 0, 0] and clean[3:5] == texts[3:5]
    mail = clean[1].split("!")[0]
    assert mail in clean[0] and mail.split("@")[0].upper() in clean[0] and "ann" not in clean[0].lower()
    assert clean[1].split(" card ")[1][4] == " " and " tel +1 (" in clean[1] and "4111" not in clean[1]
    woman, man = clean[2].split("Mrs. ")[1].split(" met Mr. ")
    assert woman.split()[0] in pii.GIVEN["f", "latin"] and woman.split()[1] == man.rstrip(".") and "Miller" not in clean[2]
    assert len(set(clean[5:])) == 500
    assert pii.replace_personal_data(odd_docs, "k").select("doc.*").columns == odd_docs.columns


def test_relatives_stay_apart(spark):
    """Of 40 people with one family name, each keeps a name of their own; the family keeps one name."""
    texts = [f"Mr. {g} Smith" for g in pii.KNOWN_MEN.split("|")[:20]] + [f"Mrs. {g} Smith" for g in pii.KNOWN_WOMEN.split("|")[:20]]
    texts += ["Mr. James Smith and Mr. Smith", "Mr. William Smith", "MR. X"]
    out = [r[0] for r in pii.replace_personal_data(docs_of(spark, texts), "k").orderBy("doc.doc_id").select("doc.text").collect()]
    assert len(set(out[:40])) == 40 and len({t.split()[-1] for t in out[:40]}) == 1 and "Smith" not in " ".join(out)
    assert out[40].endswith(f" and Mr. {out[0].split()[-1]}") and out[40].split(" and ")[0] != out[41]


def test_long_repetitions_do_not_end_the_job(spark):
    """Made-up values whose parts repeat 10,000 times."""
    many = 10_000
    texts = ["+12" + " 34" * many, "a@b" + ".cd" * many, "1" + " 2" * many, "AB12" + " CD34" * many, "0" * many, "x=" * many, "name." * many, "Dear " * many, "ab:" * many]
    out = pii.replace_personal_data(docs_of(spark, texts), "k").orderBy("doc.doc_id").select("doc.text", "replaced").collect()
    assert out[0]["replaced"] == out[1]["replaced"] == 1 and out[0]["text"][:4] == "+12 " and out[1]["text"].endswith(".example")


def test_taken_surrogates_are_drawn_again(spark, monkeypatch):
    """With addresses drawn from a few values, distinct entities still get distinct surrogates."""
    full = pii.disguised
    monkeypatch.setattr(pii, "disguised", lambda value, stream: F.concat(F.lit("s"), F.substr(full(value, stream), F.lit(1), F.lit(2))))
    texts = [f"{c}{d}name@host.example" for c in "abcdefgh" for d in "abcdefgh"]
    out = [r[0] for r in pii.replace_personal_data(docs_of(spark, texts), "k").select("doc.text").collect()]
    assert len(set(out)) == len(texts)


def test_common_kinds_of_personal_data_are_replaced(spark):
    """Each value goes, what stands around it stays."""
    values = ["123-45-6789", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "2001:db8:85a3::8a2e:370:7334", "fe80:0:0:0:1:2:3:4", "415.555.0123", "415 555 0123",
              "020 7946 0958", "01632 960001", "030/12345678", "01 23 45 67 89", "8 (495) 123-45-67", "Jane Miller", "Peter J. Walker", "Иван Петров"]
    labelled = ["Name: Xenia Miller", "Dear Xenia, hello", "Contact Xenia Miller today", "Dear Mr. Miller"]
    plain = ["Contact Us or Dear Sir, on 01.02.2024 at 12:30:45, std::dead, 1 200 300 items, ISO 9001 and 3.14159"]
    texts = [f"see {v}, then" for v in values] + labelled + plain
    out = pii.replace_personal_data(docs_of(spark, texts), "k").orderBy("doc.doc_id").select("doc.text", "replaced").collect()
    for value, (text, replaced) in zip(values, out):
        assert replaced == 1 and text.startswith("see ") and text.endswith(", then") and value.split()[-1] not in text, (value, text)
    after = [r["text"] for r in out[len(values) :]]
    assert not any("Xenia" in t or "Miller" in t for t in after) and after[-1] == plain[0]
    assert after[0].startswith("Name: ") and after[1].endswith(", hello") and after[2].endswith(" today") and after[3].startswith("Dear Mr. ")


def test_replacement_ends_when_short_values_run_out(spark):
    """Masked secrets stay; more short numbers and mailboxes than there are values of their length get longer ones."""
    masked = ["password: ********", "token = ------ and 'pwd=......'"]
    numbers = [f"+{i}" for i in range(100, 900)]
    letters = [f"{c}@host.example" for c in "abcdefghijklmnopqrstuvwxyz"] + [f"secret=*****{c}" for c in "aeiou"]
    rows = pii.replace_personal_data(docs_of(spark, masked + numbers + letters), "k").orderBy("doc.doc_id").select("doc.text").collect()
    out = [r[0] for r in rows]
    assert out[:2] == masked
    assert len(set(out)) == len(out) and not set(out[2:]) & set(numbers + letters)


def test_plan_is_gapless_and_tight():
    rng = random.Random(11)
    for capacity in (10, 64):
        histogram = {n: rng.randint(1, 60) for n in range(1, capacity + 1) if rng.random() < 0.7}
        used: dict[int, list] = {}
        ranks = Counter()
        for length, low, high, first, each, offset in packing.plan_sequences(histogram, capacity):
            assert ranks[length] == low
            ranks[length] = high
            for r in range(high - low):
                used.setdefault(first + r // each, []).append((offset + r % each * length, length))
        assert ranks == Counter(histogram)
        for slots in used.values():
            end = 0
            for offset, length in sorted(slots):
                assert offset == end
                end += length
            assert end <= capacity
        free: list[int] = []  # the same piece by piece: the tightest space that fits, longest first
        for length in sorted(Counter(histogram).elements(), reverse=True):
            fits = [space for space in free if space >= length]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else capacity) - length)
        assert len(used) == len(free)


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_texts_that_the_faster_tokenizer_refuses(tokenizers_dir):
    text = "a" + " " * 999_999 + "b"
    ids = [packing.load_encoder(os.path.join(tokenizers_dir, f"byte_bpe_50k.{kind}"))(text) for kind in ("tiktoken", "json")]
    assert ids[0] == ids[1] and len(ids[0]) == 1_000_000


def test_end_of_text_marker_is_one_token(tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for text in ["a <|endoftext|> b", "<|endoftext|><|endoftext|>\n x", "<|endoftext|", "It's  \n"]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert packing.load_encoder(path)(text) == packing.load_encoder(path.replace(".json", ".tiktoken"))(text) == ids


def test_packing_round_trip(spark, odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    ranks = packing.load_encoder(path.replace(".json", ".tiktoken"))
    encode = packing.load_encoder(path)
    odd_text = "It's <|endoftext|>  \n\n naïve \U0001f600 12345 \t x  "
    assert encode(odd_text) == ranks(odd_text)
    docs = odd_docs.union(docs_of(spark, [odd_text] * 20).withColumn("doc_id", F.col("doc_id") + 100))
    rows = packing.pack_documents(docs, path.replace(".json", ".tiktoken"), 256, keep_ids=True).collect()
    ids: dict[int, dict] = {}
    filled: dict[int, list] = {}
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        ids.setdefault(r["doc_id"], {})[r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in docs.collect():
        assert [i for _, part in sorted(ids[r["doc_id"]].items()) for i in part] == [*encode(r["text"] or ""), 0]
    for slots in filled.values():
        ends = [0, *(offset + length for offset, length in sorted(slots))]
        assert [offset for offset, _ in sorted(slots)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack_documents(odd_docs.limit(0), path.replace(".json", ".tiktoken")).count() == 0
