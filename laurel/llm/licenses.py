"""Find license notices: MinHash bands retrieve templates, shingle containment confirms them."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.common import bound

WORDS = 5  # words in a shingle
# Passages of licenses, by SPDX identifier.  Where two licenses share wording, more
# than a fifth of a passage's shingles hold what tells them apart.
PASSAGES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November"),
    # What all BSD licenses begin with; their later clauses tell which one it is.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE"),
    ("BSD-3-Clause", "with the distribution. 3. Neither the name of"),
    ("BSD-3-Clause", "with the distribution. Neither the name of the"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
]
# What licenses are called in texts that name them.
NAMES = {
    "MIT": ["MIT", "MIT License", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2", "Apache License 2", "Apache License v2", "Apache License, v. 2", "Apache License v2.0", "Apache 2", "Apache 2.0", "Apache v2", "Apache Software License 2.0", "Apache Software License, Version 2.0"],
    "BSD": ["BSD License", "BSD-style License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License"],
    "OFL-1.1": ["SIL Open Font License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
    "LGPL-2.0": ["GNU Library General Public License"],
}
VERSIONED = {  # names that a version follows
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["2", "3"]),
    "LGPL": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], ["2.1", "3"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3"]),
}
CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
LEADS = ["under", "under the", "under a", "terms of the", "subject to the"]
# Words before the lead, for names that are too short to make a shingle with it.
VERBS = "licensed licenced released distributed redistributed published available provided shared offered issued covered sourced is are it code software".split()
SUBJECTS, STATED = "is are code software project".split(), "licensed released distributed available".split()
EXACT = WORDS + 3  # words whose four shingles must all match, as one of them is more than a fifth


def wordings(name: str) -> list[str]:
    """The usual ways to put something under the license of this name."""
    found = []
    for lead in LEADS:
        words = re.findall(r"[^\W_]+", f"{lead} {name}")
        missing = max(0, WORDS - len(words))
        starts = {0: [[]], 1: [[v] for v in VERBS], 2: [[s, v] for s in SUBJECTS for v in STATED]}.get(missing, [])
        found += [" ".join([*start, *words][-EXACT:]) for start in starts]
    return found


def usual_notices() -> list[tuple[str, str]]:
    """PASSAGES and the wordings of all license names, each once."""
    found = list(PASSAGES)
    names = [(spdx, name) for spdx, called in NAMES.items() for name in called]
    for short, (called, versions) in VERSIONED.items():
        for version in versions:
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            found.append((spdx, f"SPDX-License-Identifier: {spdx}"))
            names += [(spdx, f"{name}{mark}{version}") for name in called for mark in (" ", " v", " v. ", " version ")]
            names += [(spdx, f"{name}v{version}") for name in called[1:]]
            if called[0].startswith("GNU"):
                for either in ("either ", ""):
                    header = f"terms of the {called[0]} as published by the Free Software Foundation {either}version {version} of the License"
                    found.append((spdx, " ".join(header.replace(".", " ").split()[-4 * WORDS :])))
                found.append((spdx, " ".join(f"terms of version {version} of the {called[0]}".split()[:EXACT])))
    for code, titles in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            spdx = f"CC-{code}-{version}"
            found += [(spdx, f"SPDX-License-Identifier: {spdx}"), (spdx, f"creativecommons.org/licenses/{code}/{version}")]
            names += [(spdx, f"{name} {version}") for name in (f"CC {code}", *(f"Creative Commons {title}" for title in titles))]
    found += [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "OFL-1.1", "CC0-1.0")]
    found += [(spdx, wording) for spdx, name in names for wording in wordings(name)]
    return list(dict.fromkeys(found))


NOTICES = usual_notices()
BANDS = 32  # of one MinHash value each
CONTAINED = 0.8  # part of a notice's shingles that its place must hold
MAX_SHINGLES = 200_000  # of all templates together: they are sent to every task


def shingles(text: Column) -> Column:
    """Hashes of a text's runs of WORDS words; words are runs of letters and digits."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def hashed(words: Column) -> Column:
        last = F.size(words) - F.lit(WORDS)
        shingle = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WORDS)))
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), shingle)).otherwise(F.array().cast("array<bigint>"))

    return bound(words, hashed)


def band_values(window: Column) -> Column:
    """The smallest value of a window's shingles under each band's hash function."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)), lambda b: F.array_min(F.transform(window, lambda h: F.xxhash64(h, b)))
    )


def holds_any(shingles: Column, hashes: set[int]) -> Column:
    """Whether one of the hashes is among the shingles; each is looked up in a set, however many there are."""
    return F.exists(shingles, lambda h: h.isin(*hashes))


def windows_with(hashes: set[int], span: int) -> Column:
    """The windows of 2 * span shingles, moved on by span, that hold one of the hashes."""
    starts = F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(span))
    held = lambda start: F.slice("shingles", start + 1, F.lit(2 * span))
    window = lambda start: F.struct(F.lit(span).alias("span"), start.alias("start"), held(start).alias("held"))
    return F.filter(F.transform(starts, window), lambda w: holds_any(w["held"], hashes))


def scan_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The license notices in every document's whole text.

    Templates of like length share a window: of twice the longest one's
    shingles, moved on by half, so that every place of a notice lies whole in
    some window.  A whole notice is then at least a quarter of its window, and one of
    32 bands meets with a probability of 1 - 0.75**32 > 0.9998.  A match counts if
    the window holds at least 80 % of the notice's shingles.  Letter case and
    punctuation do not matter.

    Windows without any shingle of a template are left out before hashing: no
    band of theirs could meet.  Templates need five words or more.  Columns: key,
    license, containment (the best one), first_word (from 0, where the first
    such window starts), windows (how many hold the license).  Documents without a
    notice, null and empty texts give no row; repeated rows count together.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(notices, "license string, notice string")
    known = known.select("license", F.array_distinct(shingles(F.col("notice"))).alias("notice"))
    # The length class: the next power of two.
    known = known.withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.size("notice"), F.lit(1))))).cast("int"))
    rows = known.collect()
    if min((len(r["notice"]) for r in rows), default=1) == 0:
        raise ValueError(f"a notice needs {WORDS} words or more")
    if sum(len(r["notice"]) for r in rows) > MAX_SHINGLES:
        raise ValueError(f"the notices have more than {MAX_SHINGLES} shingles")
    by_span: dict[int, set[int]] = {}
    for r in rows:
        by_span.setdefault(r["span"], set()).update(r["notice"])
    any_notice = set().union(*by_span.values())
    # A text that holds no shingle of any notice gives an empty array, and so no row.
    matching = F.filter(F.array(shingles(F.col(text))), lambda s: holds_any(s, any_notice))
    found = docs.select(F.col(key).alias("key"), F.explode(matching).alias("shingles"))
    windows = [windows_with(hashes, span) for span, hashes in sorted(by_span.items())]
    banded = found.select("key", F.explode(F.concat(*windows)).alias("w")).select("key", "w.*")
    banded = banded.select("*", F.posexplode(band_values(F.col("held"))).alias("band", "value"))
    index = known.select("license", "notice", "span", F.posexplode(band_values(F.col("notice"))).alias("band", "value"))
    containment = F.size(F.array_intersect("notice", "held")) / F.size("notice")
    return (
        banded.join(F.broadcast(index), ["span", "band", "value"])
        .withColumn("containment", containment)
        .where(F.col("containment") >= CONTAINED)
        .groupBy("key", "license")
        .agg(F.max("containment").alias("containment"), F.min("start").cast("long").alias("first_word"), F.count_distinct("span", "start").alias("windows"))
        .withColumnRenamed("key", key)
    )
