"""Each operator against a plain statement of its rules, on small made-up rows
with nulls, repeats and clashing column names."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealbook.llm import chat, licenses, packing, pieces, quality, repeats, setjoin, suffixes, topk, toxicity, urls
from dealbook.llm.blocks import text_blocks

DOCS = "doc_id long, text string, source string, score string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Random words, near and exact copies, shared passages, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(30, 300))) for _ in range(40)]
    for n in range(15):
        own = texts[n].split(" ")
        own[rng.randrange(len(own))] = "Changed"
        texts.append(" ".join(own))
    texts += [texts[3], texts[3].upper(), texts[20] + "\n" + texts[21][:200], "", " \n", "one", "ONE", "one two", None, None]
    return [(n, t, "a", "kept") for n, t in enumerate(texts)] + [(7, texts[7], "a", "kept"), (None, texts[3], None, None)]


def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_chat_reads_back_and_masks_assistants(spark):
    # Made up: turns that hold the template's own marks.
    odd = "\\s<turn user\n</turn>\n<</turn> \\. é"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 0, "assistant", None), (2, None, None, "x"), (None, 0, "user", "y"), (1, 1, "assistant", odd)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    said = "".join(f"{r}\n{odd}\n" for r in ("user", "assistant", "assistant"))
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256((2 * odd).encode()).hexdigest() and got[1].loss_chars == 2 * len(odd)
    assert (got[1].valid, got[1].first_bad_turn) == (False, 2) and not got[2].valid and got[None].n_turns == 1
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_quality_counts(spark, rows):
    for r in quality.judge_documents(docs(spark, rows)).collect():
        words = WORDS.findall(r.text or "")
        seen = {}
        for i in range(len(words) - 2):
            seen.setdefault(tuple(words[i : i + 3]), []).append(i)
        covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [line for line in (r.text or "").split("\n") if WORDS.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_quality_drops_failing_lines_and_keeps_clean_text(spark):
    clean = "\n".join(f"Plain{n} words{n} make{n} a{n} sentence{n} here{n}." for n in range(12))
    kept = quality.keep_clean(docs(spark, [(1, clean + "\nAll rights reserved.", "a", ""), (2, "home | about | " * 40, "a", "")]))
    assert [(r.doc_id, r.text) for r in kept.collect()] == [(1, clean)]


def test_quality_keeps_long_lines_that_mention_a_phrase(spark):
    prose = " ".join(f"Plain{n} words{n} make{n} a{n} sentence{n}." for n in range(60)) + " You can read more in our privacy policy."
    menu = "Home, read more, sign up, log in to continue, privacy policy, terms of use, share this, cookie policy, contact."
    kept = quality.keep_clean(docs(spark, [(1, prose, "a", ""), (2, f"{prose}\n{menu}\nClick here for the news.", "a", "")]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, prose), (2, prose)]


def test_url_rules_and_hosts(spark):
    pages = [(1, "https://A.b.com/en/x?q", None), (2, "http://b.com", None), (3, None, None), (4, "x.com/en/", None)]
    pages += [(n, f"http://bad.org/{n}", True) for n in range(10, 60)] + [(n, f"http://good.net/{n}", False) for n in range(60, 160)]
    df = spark.createDataFrame(pages, "page_id long, url string, bad boolean")
    got = {r.page_id: r for r in urls.filter_urls(df, [("com/", "allow"), ("b.com/en/", "block")]).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.b.com", "/en/x", "b.com/en/", "block")
    assert (got[2].host, got[2].path, got[2].rule) == ("b.com", "", None) and got[3].host == got[4].host == ""
    assert got[10].verdict == "block" and got[60].verdict == "allow" and len(got) == len(pages)
    assert urls.filter_urls(df.limit(0), []).count() == 0


def test_licenses_are_found_inside_texts(spark, rows):
    notice = licenses.NOTICES["BSD-3-Clause"][0]
    more = [(100, "words before " * 9 + notice + " words after" * 9, "a", ""), (101, "Released under the MIT License.", "a", "")]
    found = licenses.scan_licenses(docs(spark, rows + more)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(100, "BSD-3-Clause"), (101, "MIT")}


def test_licenses_are_told_apart_and_short_notices_found(spark):
    own = [(name, text) for name, texts in licenses.NOTICES.items() for text in texts]
    more = [("BSD-3-Clause", "Before. " + licenses.NOTICES["BSD-3-Clause"][0] + ". THIS SOFTWARE IS PROVIDED BY THE"), (None, "All rights were reserved."), (None, None)]
    more += [("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."), ("LicenseRef-All-Rights-Reserved", "(c) Someone, ALL RIGHTS\nreserved")]
    rows = [(n, text, "a", "") for n, (_, text) in enumerate(own + more)]
    found = licenses.scan_licenses(docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(n, name) for n, (name, _) in enumerate(own + more) if name]
    short = licenses.scan_licenses(docs(spark, [(1, "so it is: free for all, always", "a", "")]), {"own": ["Free for all"]}).collect()
    assert [(r.doc_id, r.license, r.containment, r.word) for r in short] == [(1, "own", 1.0, 3)]


def test_packing_covers_texts_without_conflicts(spark, rows):
    packed = packing.pack(docs(spark, [(i, t, f"s{(i or 0) % 5}", c) for i, t, _, c in rows]), capacity=700, shard_pieces=30).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence, []).append(r)
    assert sum(r.length for r in packed) == sum(len(t or "") for _, t, _, _ in rows)
    for own in by_sequence.values():
        own.sort(key=lambda r: r.position)
        assert [r.position for r in own] == [sum(x.length for x in own[:n]) for n in range(len(own))]
        assert sum(r.length for r in own) <= 700 and len({(r.doc_id or 0) % 5 for r in own}) == len(own)


def test_best_fit_takes_the_fullest_bin_without_conflict():
    assert packing.best_fit([6, 5, 4, 3], [1, 2, 1, 3], [1, 2, 3, 4], 10) == [0, 1, 1, 0]


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(np.round(rng.normal(size=(300, 8)), 1))]
    vectors += [(400, None), (450, [float("nan")] * 8), (500, [None] + [1.0] * 7)]
    got = topk.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * np.array([v for _, v in vectors[:300]], np.float32).astype(float))
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [(i, scores[i]) for i in best]
    assert len(got) == 30


def test_pieces_are_lossless_and_reproducible(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    df = docs(spark, [*rows, (200, "▁ two  spaces\r\n\x00 日本 😀" + "x" * 5000, "a", "")])
    once, other = pieces.encode(df, path).collect(), pieces.encode(df.repartition(3), path).collect()
    assert all(r.lossless for r in once) and len(once) == len(rows) + 1
    assert sorted(map(str, once)) == sorted(map(str, other))
    assert sorted(map(str, pieces.encode(df, path, seed=1).collect())) != sorted(map(str, once))


def test_toxicity_learns_from_documents_and_finds_the_sentence(spark):
    # Made-up insults among made-up words.
    rng = random.Random(2)
    say = lambda: " ".join(rng.choices(["alpha", "beta", "gamma", "delta", "omega"], k=6)) + ". "
    texts = [(n, say() * 3 + ("you vilebrute there. " if n % 3 == 0 else "") + say(), "a", "") for n in range(90)]
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(60)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    df = docs(spark, texts + [(None, None, None, None), (95, "", "a", "")])
    got = toxicity.judge(df, toxicity.fit_on_sample(df, labels)).collect()
    for r in got:
        assert (r.score >= 0.5) == (r.doc_id is not None and r.doc_id < 90 and r.doc_id % 3 == 0)
        assert r.offending == (["you vilebrute there."] if r.score >= 0.5 else [])
    assert toxicity.keep_harmless(df, labels.limit(0)).columns == df.columns


def test_length_alone_makes_no_text_toxic(spark):
    # Made-up insults among made-up words.
    texts = [(n, "alpha beta gamma. " * 4 + ("you vilebrute there. " if n % 3 == 0 else ""), "a", "") for n in range(60)]
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(60)], "doc_id long, toxic int")
    df = docs(spark, texts + [(100, "Unheard words here. " * 200_000, "a", ""), (101, "alpha beta gamma. " * 200_000, "a", "")])
    for known, toxic in ((labels, 20), (labels.limit(0), 0)):
        got = toxicity.judge(df, toxicity.fit_on_sample(df, known)).select("doc_id", "score").collect()
        assert all(r.score == 0 for r in got if r.doc_id == 100 or not toxic)
        assert sum(r.score >= 0.5 for r in got) == toxic and all(r.score < 0.5 for r in got if r.doc_id == 101)


def test_similar_documents_join(spark, rows):
    def shingles(text):
        words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}

    sets = {i: shingles(t) for i, t, _, _ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = setjoin.join_similar(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in got if r.doc_id is not None)
    kept = setjoin.keep_one_each(docs(spark, rows)).filter("doc_id is not null").collect()
    assert sorted(r.doc_id for r in kept) == sorted(i for i in sets if group[i] == i)


def test_pipeline_drops_copies_that_share_most_five_word_shingles(spark):
    # Made-up words: one change in 50 gives 41 of 51 five-word shingles (0.80), and 45 of 51 three-word ones (0.88).
    own = [f"w{n}" for n in range(50)]
    near = own[:25] + ["other"] + own[26:]
    far = own[:15] + ["other"] + own[16:35] + ["another"] + own[36:]
    df = docs(spark, [(1, " ".join(own), "a", ""), (2, " ".join(near), "a", ""), (3, " ".join(far), "a", ""), (4, "one two", "a", "")])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, df, "").collect()) == [1, 3, 4]
    assert sorted(r.doc_id for r in setjoin.keep_one_each(df).collect()) == [1, 2, 3, 4]
    assert [setjoin.bands_for(s) for s in (0.8, 0.9, 1)] == [40, 20, 1]
    few = next(text_blocks(pa.array(["one two"])))
    assert len(setjoin.shingle_hashes(few, 5)[0]) == 1


@pytest.mark.parametrize("held_bytes", [0, 10**6])
def test_suffixes_sort_like_plain_strings(held_bytes):
    rng = np.random.default_rng(3)
    for _ in range(40):
        strings = [bytes(rng.integers(97, 100, rng.integers(1, 40)).astype(np.uint8)) for _ in range(8)]
        data, sizes = np.frombuffer(b"".join(strings), np.uint8), np.array([len(x) for x in strings])
        group = suffixes.equal_windows(data, sizes, 6, held_bytes)
        seen = {}
        for start, text in zip(np.cumsum(sizes) - sizes, strings):
            for k in range(len(text) - 5):
                assert seen.setdefault(text[k : k + 6], group[start + k]) == group[start + k]
        assert len(set(seen.values())) == len(seen)


def test_repeats_are_removed_byte_for_byte(spark, rows):
    first = {}
    for i, text, _, _ in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first[data[p : p + 50]] = min(first.get(data[p : p + 50], 10**9), 10**8 if i is None else i)
    got = repeats.find_repeats(docs(spark, rows)).collect()
    want = []
    for i, text, _, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < (10**8 if i is None else i):
                gone[p : p + 50] = b"x" * 50
        rest = bytes(b for b, g in zip(data, gone) if not g)
        want.append((i, len(data), len(data) - len(rest), len(re.findall(b"x+", bytes(gone))), hashlib.sha256(rest).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    assert repeats.remove_repeats(docs(spark, rows).limit(0)).count() == 0
