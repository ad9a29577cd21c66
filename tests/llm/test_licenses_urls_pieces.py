import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealbook.llm import licenses, pieces, urls
from dealbook.session import stored


def test_licenses_named_in_a_few_words(spark):
    texts = {
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "License: MIT": "MIT",
        "This project is MIT licensed.": "MIT",
        "Distributed under the MIT license": "MIT",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "Code is released under GPLv3.": "GPL-3.0",
        "You may permit a license to be licensed under another name.": None,
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scan_licenses(df).collect()}
    assert [found.get(n) for n in range(len(texts))] == list(texts.values())


def test_no_notice_is_missed_by_the_bands(spark):
    # Made up: each long notice in the middle of other words, at many offsets.
    notices = {"own": [licenses.NOTICES["MIT"][2]], "other": [licenses.NOTICES["BSD-3-Clause"][0]]}
    rows = [(n, "w " * n + notices["own" if n % 2 else "other"][0] + " v" * 99) for n in range(120)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {(r.doc_id, r.license) for r in got} == {(n, "own" if n % 2 else "other") for n in range(120)}


def posterior(pages, z=1.645):
    """Shares of bad pages by host, from the written rules."""
    def pooled(key):
        found = {}
        for host, bad in pages:
            b, n = found.get(key(host), (0, 0))
            found[key(host)] = (b + bad, n + 1)
        return found

    def strength(groups):
        n = sum(s for _, s in groups.values())
        mean = sum(b for b, _ in groups.values()) / n
        around = sum(b * b / s for b, s in groups.values()) - mean * mean * n
        spare = n - sum(s * s for _, s in groups.values()) / n
        between = (around - (len(groups) - 1) * mean * (1 - mean)) / spare if spare else 0
        return min(1000, max(2, mean * (1 - mean) / between - 1)) if between > 0 else 1000

    domain, suffix = lambda h: ".".join(h.split(".")[-2:]), lambda h: h.split(".")[-1]
    hosts, domains, suffixes = pooled(str), pooled(domain), pooled(suffix)
    every = (sum(b for _, b in pages) + 1) / (len(pages) + 2)
    out = {}
    for host, (bad, seen) in hosts.items():
        (db, dn), (sb, sn) = domains[domain(host)], suffixes[suffix(host)]
        outer = (sb - db + strength(suffixes) * every) / (sn - dn + strength(suffixes))
        prior = (db - bad + strength(domains) * outer) / (dn - seen + strength(domains))
        mean = (bad + strength(hosts) * prior) / (seen + strength(hosts))
        out[host] = (mean, max(0, mean - z * math.sqrt(mean * (1 - mean) / (seen + strength(hosts) + 1))))
    return out


def test_host_reputation_matches_the_written_rules(spark):
    # Made-up hosts: one bad through and through, one bad but hardly seen.
    pages = [("bad.a.org", n % 10 < 8) for n in range(90)] + [("few.b.org", True)] * 2
    pages += [(f"h{n % 7}.{'cde'[n % 3]}.{('org', 'net')[n % 2]}", n % 9 == 0) for n in range(400)]
    got = urls.host_reputation(spark.createDataFrame(pages, "host string, bad boolean")).collect()
    want = posterior(pages)
    assert {r.host for r in got} == set(want)
    for r in got:
        assert (r.bad_share, r.low) == pytest.approx(want[r.host], abs=1e-9)
    rows = [(n, f"http://{host}/", bad) for n, (host, bad) in enumerate(pages)]
    judged = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), [])
    assert {r.host for r in judged.filter("verdict = 'block'").collect()} == {"bad.a.org"}


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_stored_ids_give_the_text_again(spark, model_path):
    long_text = "".join(chr(0x4E00 + n * 7919 % 5000) for n in range(40_000))
    texts = [None, "", " two  spaces\r\n\x00 日本 😀", "x" * 3000, long_text, "same", "same"]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    encoded = stored(spark, pieces.encode(df, model_path), "encoded-test")
    assert encoded.filter("not lossless").count() == 0
    assert {r.doc_id: r.text for r in pieces.decode(encoded, model_path).collect()} == {n: t or "" for n, t in enumerate(texts)}
    nothing = encoded.limit(1).withColumn("ids", F.lit(None).cast("array<int>"))
    assert pieces.decode(nothing, model_path).first().text is None


def test_segmentations_are_drawn_by_their_probability(spark, model_path):
    with open(model_path, "rb") as file:
        vocabulary = pieces.read_vocabulary(file.read())
    word, ways = b"there", {(): 0}
    known = {vocabulary.decoded[i]: (i, s) for i, s in zip(vocabulary.ids.tolist(), vocabulary.scores.tolist())}

    def cut(rest):
        if not rest:
            yield (), 0.0
        for size in range(1, len(rest) + 1):
            if rest[:size] in known:
                piece, score = known[rest[:size]]
                for tail, more in cut(rest[size:]):
                    yield (piece, *tail), score + more

    ways = dict(cut(word))
    total = sum(map(math.exp, ways.values()))
    draws = 40_000
    df = spark.range(draws).select(F.col("id").alias("doc_id"), F.lit(word.decode()).alias("text"))
    drawn = Counter(tuple(r.ids) for r in pieces.encode(df, model_path).select("ids").collect())
    assert set(drawn) <= set(ways) and len(ways) > 5
    for way, score in ways.items():
        share = math.exp(score) / total
        assert abs(drawn[way] / draws - share) < 5 * np.sqrt(share / draws) + 1e-4
