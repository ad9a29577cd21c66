"""License notices found inside texts.

Overlapping word windows are compared with the notices by MinHash bands; what
the bands retrieve is then checked by exact containment of five-word shingles.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
# A window is at most four times as long as the notice that it holds, so they share
# 0.19 of their shingles at least. With bands of one hash each, such a window is
# missed with probability 0.81^80, less than one in ten million.
BANDS = 80
CONTAINMENT = 0.8


def _gnu(kind: str, version: str) -> list[str]:
    """The short form and the file header of a GNU license. Of the header only
    what tells kinds and versions apart: they share the rest."""
    name = f"GNU {kind}General Public License"
    return [
        f"{'' if kind else 'under '}the {name}, version {version}",
        f"terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
    ]


def _creative_commons(short: str, name: str, version: str) -> list[str]:
    return [
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {'International' if version == '4.0' else 'Unported'} License.",
    ]


def _by_name(identifier: str, *names: str) -> list[str]:
    """How files and read-me texts name a license in a few words."""
    forms = ("License: {}", "{} licensed", "under {}", "under the {} license", "licensed {}")
    return [f"SPDX-License-Identifier: {identifier}", *[form.format(name) for name in names for form in forms]]


# Notices by SPDX identifier, as projects write them. LicenseRef- marks what SPDX
# has no identifier for: the opening that all BSD licenses share, and no license.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License 2.0"],
    "GPL-2.0": _gnu("", "2"),
    "GPL-3.0": _gnu("", "3"),
    "LGPL-2.1": _gnu("Lesser ", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "3"),
    "AGPL-3.0": _gnu("Affero ", "3"),
    "BSD-2-Clause": [
        "licensed under the BSD 2-Clause License",
        # Where the three-clause license has its third clause, this one goes on.
        "provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
        "licensed under the BSD 3-Clause License",
    ],
    "LicenseRef-BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "ISC": [
        "licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "licensed under the Mozilla Public License 2.0",
    ],
    "EPL-2.0": [
        "made available under the terms of the Eclipse Public License 2.0",
        "licensed under the Eclipse Public License 2.0",
    ],
    "CC0-1.0": [
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _version in ("2.0", "3.0", "4.0"):
    for _short, _name in CREATIVE_COMMONS.items():
        NOTICES[f"CC-{_short}-{_version}"] = _creative_commons(_short, _name, _version)

# The short names that projects use.
SHORT_NAMES = {
    "MIT": ("MIT",),
    "Apache-2.0": ("Apache 2.0", "Apache-2.0"),
    "GPL-2.0": ("GPLv2", "GPL-2.0"),
    "GPL-3.0": ("GPLv3", "GPL-3.0"),
    "LGPL-2.1": ("LGPLv2.1", "LGPL-2.1"),
    "LGPL-3.0": ("LGPLv3", "LGPL-3.0"),
    "AGPL-3.0": ("AGPLv3", "AGPL-3.0"),
    "BSD-2-Clause": ("BSD-2-Clause",),
    "BSD-3-Clause": ("BSD-3-Clause",),
    "ISC": ("ISC",),
    "MPL-2.0": ("MPL 2.0", "MPL-2.0"),
    "EPL-2.0": ("EPL 2.0", "EPL-2.0"),
}
for _identifier, _names in SHORT_NAMES.items():
    NOTICES[_identifier] += _by_name(_identifier, *_names)


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(text: Column) -> Column:
    """Hashes of all five-word shingles in order; words are lower-case runs of
    letters and digits. Empty for a null text or one of fewer words."""

    def hashed(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])
        )

    return F.get(
        F.transform(F.array(_words(text)), lambda w: F.when(F.size(w) >= SHINGLE, hashed(w)).otherwise(F.array().cast("array<bigint>"))),
        F.lit(0),
    )


def _bands(shingles: Column) -> Column:
    """The smallest hash of a set under each of BANDS hash functions."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, b)))
    )


def _templates(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """license, notice (its number), shingles and size class of each notice.
    The class is the power of two at or above its number of shingles."""
    rows = [(name, n, text) for n, (name, text) in enumerate((k, t) for k, ts in notices.items() for t in ts)]
    own = spark.createDataFrame(rows, "license string, notice int, text string")
    own = own.select("license", "notice", F.array_distinct(shingles_of(F.col("text"))).alias("own")).filter(F.size("own") > 0)
    return own.withColumn("width", F.pow(F.lit(2), F.ceil(F.log2(F.size("own")))).cast("int"))


def _short_notices(docs: DataFrame, notices: dict[str, list[str]]) -> DataFrame:
    """Where notices of fewer than five words stand, which have no shingle: each
    is compared whole with windows of as many words."""
    split = {(name, tuple(re.findall(r"[^\W_]+", text.lower()))) for name, texts in notices.items() for text in texts}
    short = sorted((name, list(words)) for name, words in split if 0 < len(words) < SHINGLE)
    own = docs.sparkSession.createDataFrame(short, "license string, own array<string>")
    any_of = "|".join(r"[^\p{L}\p{N}]+".join(words) for _, words in short)
    # The pattern picks the few texts that are cut into words.
    holding = docs.filter(F.lower("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{any_of})(?![\p{{L}}\p{{N}}])") if short else F.lit(False))
    places = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda i: (F.get("words", i) == F.get("own", F.lit(0))) & (F.slice("words", i + 1, F.size("own")) == F.col("own")),
    )
    return (
        holding.select("doc_id", _words(F.col("text")).alias("words"))
        .join(F.broadcast(own), F.array_contains("words", F.get("own", F.lit(0))))
        .select("doc_id", "license", F.lit(1.0).alias("containment"), F.get(places, F.lit(0)).alias("start"))
        .filter("start is not null")
    )


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per document and license found in it: doc_id, license,
    containment (the largest share of a notice's shingles found in one window)
    and word (where the first such window begins, counted from 0).

    docs: columns doc_id and text; others are ignored. A null text has no
    notices; repeated rows count as one document. Windows are twice as long as
    the notices of their size class and start every half window, so each
    occurrence lies whole in one. Only windows that hold some shingle of a
    notice are hashed: the others cannot share a minimum with any. A notice of
    fewer than five words is found where all its words stand in order.
    """
    # The notices are a parameter of a few dozen texts, whatever the size of docs.
    notices = notices or NOTICES
    templates = _templates(docs.sparkSession, notices)
    known = templates.agg(
        F.array_distinct(F.flatten(F.collect_list("own"))).alias("known"), F.array_sort(F.collect_set("width")).alias("widths")
    )
    hashed = docs.select("doc_id", shingles_of(F.col("text")).alias("shingles"))
    holding = hashed.join(F.broadcast(known), F.arrays_overlap("shingles", "known"))
    # The few shingles in common are looked up for each place, not all that are known.
    holding = holding.withColumn("common", F.array_intersect("shingles", "known"))
    hits = F.filter(
        F.transform("shingles", lambda s, i: F.when(F.array_contains("common", s), i)), lambda i: i.isNotNull()
    )
    # A shingle at i lies in the windows that start at the last two multiples of the width.
    starts = F.array_distinct(
        F.flatten(
            F.transform(
                "widths",
                lambda w: F.flatten(
                    F.transform(
                        hits,
                        lambda i: F.transform(
                            F.array(F.lit(0), F.lit(1)),
                            lambda back: F.struct(w.alias("width"), ((F.floor(i / w) - back) * w).cast("int").alias("start")),
                        ),
                    )
                ),
            )
        )
    )
    windows = (
        holding.select("doc_id", "shingles", F.explode(starts).alias("at"))
        .select(
            "doc_id",
            F.greatest("at.start", F.lit(0)).alias("start"),
            "at.width",
            F.slice("shingles", F.greatest("at.start", F.lit(0)) + 1, F.col("at.width") * 2).alias("window"),
        )
    )
    found = windows.select("*", F.posexplode(_bands(F.col("window"))).alias("band", "least"))
    index = templates.select("*", F.posexplode(_bands(F.col("own"))).alias("band", "least"))
    share = F.size(F.array_intersect("window", "own")) / F.size("own")
    return (
        found.join(F.broadcast(index), ["width", "band", "least"])
        .withColumn("containment", share)
        .filter(F.col("containment") >= CONTAINMENT)
        .select("doc_id", "license", "containment", "start")
        .unionByName(_short_notices(docs, notices))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("start").cast("long").alias("word"))
    )
