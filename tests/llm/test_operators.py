"""Every operator on small rows made up for the test, odd ones included."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendmark.llm import packing
from lendmark.llm.chat_examples import conversation_digests, escape, reply_examples, unescape
from lendmark.llm.fingerprints import SPAN, likeness, with_fingerprint
from lendmark.llm.license_scan import TEMPLATES, find_licenses
from lendmark.llm.line_dedup import drop_repeated_passages
from lendmark.llm.mixing import mix_sources, take_mix
from lendmark.llm.near_duplicates import drop_near_duplicates, near_duplicates
from lendmark.llm.packing import pack_documents, piece_lengths
from lendmark.llm.personal_data import LABELLED_LINES, ShapeModel, _shape, find_personal_data, pattern_spans
from lendmark.llm.quality_model import score_quality
from lendmark.llm.quality_rules import COUNTS, MEASURES, binomial_tail, judge_documents, keep_good_documents, learn_cutoffs, verdicts

SCHEMA = "doc_id bigint, text string, lang string, source string, class string, row string"


def _docs(spark, texts):
    """Documents with these texts, and columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "c", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _words(n, seed):
    draw = random.Random(seed)
    return [draw.choice("ka lo mi nu re sa to vu".split()) + draw.choice("bar den fil gon".split()) + str(draw.randrange(50)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    copy = _words(60, 1)
    near = copy[:30] + ["changed"] + copy[31:]
    return [None, "", " \t\n", "one", "One", "a b c d", " ".join(copy), " ".join(copy), " ".join(near).upper(), "x" * 50_000, " ".join(_words(20_000, 2)), "é ü\n\nñ"]


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    texts = odd_texts + [" ".join(w if (i * 7 + j) % 23 else f"w{i}" for j, w in enumerate(_words(40, 3))) for i in range(30)]
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(_docs(spark, texts)).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    kept = drop_near_duplicates(_docs(spark, texts))
    assert kept.columns == _docs(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == set(group)


def test_packing_round_trip(spark, odd_texts):
    path = packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts + ["It's İstanbul... <|endoftext|>x, 12,5!", "a b\x85c\x1cd"]
    tokenizer, found = Tokenizer.from_file(path), {}
    rows = pack_documents(_docs(spark, texts), longest=64).collect()
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length == len(r.ids) // 4 and r.length & (r.length - 1) == 0 and r.offset == 0
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert piece_lengths(2048 + 5, 2048) == [2048, 4, 1]


def test_packing_puts_equal_lengths_side_by_side(spark):
    docs = _docs(spark, [" ".join(_words(n, n)) for n in range(1, 90)]).repartition(3)
    rows = pack_documents(docs, longest=64).withColumn("part", F.spark_partition_id()).collect()
    for _, part in itertools.groupby(sorted(rows, key=lambda r: r.sequence_id), key=lambda r: r.part):
        lengths = [r.length for r in part]
        assert lengths == sorted(lengths)


def test_line_dedup_keeps_first_passages(spark):
    passage = "first line\nsecond line\n\nthird line"
    texts = [f"intro\n{passage}\nend", f"other\n{passage}\ntail", "first line\nsecond line", None, "", passage]
    found = {r.row.doc_id: r.row.text for r in drop_repeated_passages(_docs(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "other\n\ntail", 2: texts[2], 3: None, 4: "", 5: ""}


def test_line_dedup_finds_passages_without_whole_lines(spark):
    passage, own = _words(50, 11), [_words(30, i) for i in range(12, 18)]
    first = " ".join(own[0] + passage + own[1])
    inside = " ".join(own[2] + passage[:20]) + "\n" + " ".join(passage[20:] + own[3])
    short = " ".join(own[4] + passage[:40] + own[5])
    texts = [first, inside, short, first, "Same words again. " * 60]
    found = {r.row.doc_id: r for r in drop_repeated_passages(_docs(spark, texts), words=40).collect()}
    left = found[1].row.text.split()
    assert left[:30] == own[2] and left[-30:] == own[3] and len(left) <= 60 + 2 * 6 and found[1].n_removed > 2
    assert [found[i].row.text for i in (0, 2, 3)] == [first, short, ""]
    assert found[4].row.text == "Same words again. "


def test_line_dedup_equals_brute_force(spark):
    """Sentences on lines of their own or not, some of them repeated, against the rule applied text by text."""
    draw = random.Random(5)
    known = [" ".join(_words(draw.randrange(4, 15), i)) + "." for i in range(300)]
    texts = []
    for i in range(60):
        at = draw.randrange(280)
        parts = [draw.choice(known) for _ in range(5)] + known[at : at + draw.randrange(2, 9)] + [draw.choice(known) for _ in range(5)]
        texts.append("".join(part + draw.choice([" ", "\n", "\n \n"]) for part in parts))
    texts += [texts[7], None, "", " \n"]
    first: dict = {}
    split = [re.split(r"(?<=\n)|(?<=[.!?][ \t])", text or "") for text in texts]
    spots = [[i for i, part in enumerate(parts) if part.strip()] for parts in split]
    expected = {}
    for doc, (parts, own) in enumerate(zip(split, spots)):
        for k in range(len(own) - 2):
            first.setdefault(tuple(parts[i].strip() for i in own[k : k + 3]), (doc, k))
        later = {k + j for k in range(len(own) - 2) for j in range(3) if first[tuple(parts[i].strip() for i in own[k : k + 3])] != (doc, k)}
        gone = set()
        for k in sorted(later - {k + 1 for k in later}):
            run = list(itertools.takewhile(later.__contains__, itertools.count(k)))
            ends = [parts[own[i]].endswith("\n") or own[i] == len(parts) - 1 for i in run]
            whole = sum(ends) - (k > 0 and not parts[own[k - 1]].endswith("\n"))
            if sum(len(parts[own[i]].split()) for i in run) >= 30 or whole >= 3:
                gone |= {own[i] for i in run}
        left = "".join(part for i, part in enumerate(parts) if i not in gone)
        expected[doc] = texts[doc] if not gone else left if left.strip() else ""
    docs = _docs(spark, texts)
    found = {r.row.doc_id: r.row.text for r in drop_repeated_passages(docs.union(docs.where("doc_id = 3"))).collect()}
    assert found == expected and sum(found[i] != t for i, t in enumerate(texts)) > 10
    kept = drop_repeated_passages(docs, keep_emptied=False).select("row.*")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, t in expected.items() if t != "" or texts[i] == ""}


def test_mix_comes_near_its_targets(spark):
    docs = _docs(spark, [" ".join(["w"] * (1 + i * 37 % 90)) for i in range(400)] + [None, ""])
    mix = mix_sources(docs).collect()
    assert len(mix) == 402 and all(0 <= r.copies <= 3 for r in mix)
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.02 * own[0].target
    key = lambda rows: sorted((r.doc_id, r.copies) for r in rows)
    assert key(mix) == key(mix_sources(docs.repartition(7)).collect())
    taken = take_mix(docs, mix_sources(docs))
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in mix)


def test_mix_makes_up_for_very_long_documents(spark):
    """Three sources of ordinary documents and one giant each, whose rounding alone would miss the target by far."""
    rows = [(i, " ".join(["w"] * (20 + i % 60)), f"s{i % 3}") for i in range(6000)] + [(10_000 + i, "w " * 60_000, f"s{i}") for i in range(3)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in mix if r.source == source]
        assert all(0 <= r.copies <= 3 for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.01 * own[0].target


def test_quality_rules_and_model(spark):
    good = [" ".join(_words(80, i)) for i in range(400)]
    bad = [" ".join(w + "###" for w in _words(80, i)) for i in range(100)]
    docs = _docs(spark, good + bad + [None, "", "w " * 50])
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(500)], "doc_id bigint, quality int")
    judged = {r.doc_id: r for r in judge_documents(docs, labels).collect()}
    assert all(judged[i].kept == (i < 400) for i in judged)
    assert judged[502].n_repeat_words == 50 and judged[500].base_failed
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 400
    scores = score_quality(docs, labels).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert all(r.predicted == (r.doc_id < 400) for r in scores if r.held_out and r.doc_id < 500)
    assert binomial_tail(0, 10, 0.5) == pytest.approx(0.5**10)


def test_quality_rules_limit_what_all_measures_reject_together(spark):
    """Made-up counts: each measure alone loses 2% of the good documents, all six together 12%."""
    kinds = list(MEASURES.values())
    rows = []
    for i in range(12_000):
        good = i % 4 > 0
        high = i // 4 % 50 if good else i // 4 % 6
        counts = {name: 100 + i for name in ("n_words", "word_chars", "n_lines")} | {part: 90 if k == high else 0 for k, (part, _) in enumerate(kinds)}
        rows.append((["x", None][i // 4 % 2 if not good else i % 2], good, *[counts[c] for c in COUNTS]))
    holdout = spark.createDataFrame(rows, "stratum string, good boolean, " + ", ".join(f"{c} long" for c in COUNTS))
    judged = verdicts(holdout, learn_cutoffs(holdout)).groupBy("stratum", "good").agg(F.avg(F.when(F.col("kept"), 0).otherwise(1))).collect()
    share = {(stratum, good): lost for stratum, good, lost in judged}
    assert len(share) == 4
    for stratum in ("x", None):
        assert 0 < share[stratum, True] <= 0.05 and share[stratum, False] > 0.1


def test_personal_data(spark):
    text = "ü mail a.b@c.example.org, 10.0.0.1 or 4111 1111 1111 1111; call +1 (415) 555-0137 not 999.1.1.1"
    assert [(k, text[a:b]) for a, k, b in pattern_spans(text)] == [
        (0, "a.b@c.example.org"), (1, "10.0.0.1"), (2, "4111 1111 1111 1111"), (3, "+1 (415) 555-0137")
    ]
    docs = _docs(spark, ["ring (415) 555-0199 now", None, "", "no data in 2024 here", "a" * 30_000 + "@"])
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0].model_spans] == [("phone", 5, 19)]
    assert not any(found[i].model_spans or found[i].pattern_spans for i in (1, 2, 3, 4))


# Made up for the test, in the model's training format; none of these lines trains it.
UNSEEN_LINES = """
you can write to {email m.okafor@post.example.org} or call {phone (089) 555-0142} any time
the old address {email admin@localhost} still works
ring {phone 212-555-0164} or {phone +1 (212) 555-0165} after six
their office line {phone (312) 555-0118} is busy
leave a message at {phone 555-0147} tonight
he lost card {card 4242 4242 4242 4242} on the train
charge {card 5555-5555-5555-4444} instead of {card 378734493671000}
requests from {ip 203.0.113.9} were blocked for 15 minutes
hosts {ip 192.0.2.44} and {ip 198.51.100.77} share 1 disk
release 4.12.0 fixed 31 faults and 2 leaks
the match ended 4-2 after 120 minutes
we sold 12,500 units at 3.99 each in 2021
rooms (14) and (15) are closed until 2025-03-01
trains leave at 08:15 and 09:45 from platform 7
invoice 20394 covers 3 chairs and 12 lamps
thanks to @everyone who came
""".strip().split("\n")


def test_shape_model_on_lines_it_was_not_trained_on():
    model, right, marked, true = ShapeModel(LABELLED_LINES), 0, 0, 0
    for words, gold in map(ShapeModel._read, UNSEEN_LINES):
        scores = np.stack([model.weights[list(_shape(word))].sum(axis=0) for word in words])
        edge = np.array([False])
        tags = model.decode(scores, np.array([0]), np.array([len(words)]), edge, edge)
        right += int(((tags == gold) & (tags > 0)).sum())
        marked, true = marked + int((tags > 0).sum()), true + int((np.array(gold) > 0).sum())
    assert right >= 0.9 * marked and right >= 0.9 * true


def test_patterns_cope_with_long_runs_of_digits():
    assert pattern_spans("0" * 5000 + ".1.1.1") == [(0, 1, 5006)]
    assert pattern_spans("7" * 1_000_000) == []
    assert pattern_spans("300.1.1.1.1.1.1 x1.2.3.4") == [(17, 1, 24)]


def test_patterns_equal_plain_search(spark):
    """Random strings of telling characters, against each kind's pattern written out as it is defined."""
    draw = random.Random(9)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(re.sub("[^0-9]", "", t)) <= 19 and _luhn(re.sub("[^0-9]", "", t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
    ]
    texts = ["".join(draw.choice("0123456789" * 2 + "..--@@+() ax") for _ in range(draw.randrange(60))) for _ in range(20_000)]
    for text in texts:
        wanted = [(m.start(), k, m.end()) for k, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m[0])]
        assert pattern_spans(text) == sorted(wanted), text


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_chat_examples_read_back(spark):
    control = r"</s> <|user|> <\|x <\\/s> \ <"  # control strings made up to break the template
    turns = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "user", None), (1, 3, "assistant", "b"), (1, 4, None, "end"), (2, 0, "a|>b", "")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    assert df.where(~unescape(escape(F.col("text"))).eqNullSafe(F.col("text"))).isEmpty()
    found = {r.conv_id: r for r in conversation_digests(df).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (5, len(control) + 1, 1, 0)
    assert reply_examples(df).count() == 4


def test_licenses(spark):
    texts = [f"some words {t}, and more" for t in TEMPLATES.values()] + ["the license of the work is released", None, ""]
    found = {(r.doc_id, r.license) for r in find_licenses(_docs(spark, texts)).collect()}
    assert {(i, name) for i, name in enumerate(TEMPLATES)} <= found
    assert all(i < len(TEMPLATES) for i, _ in found)


def test_licenses_by_name_and_version(spark):
    wanted = {
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Released under the MIT License": "MIT",
        "Licensed under the MIT License": "MIT",
        "SPDX-License-Identifier: MIT": "MIT",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This work is licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License": "GPL",
        "distributed under GPLv3": "GPL-3.0",
        "under the terms of version 2 of the GNU General Public License": "GPL-2.0",
        "under the GNU General Public License (GPL) version 2": "GPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
        "Released under the BSD 3-Clause License": "BSD-3-Clause",
        "under the Apache helicopter, under the license, under the MIT dome": None,
    }
    found = {(r.doc_id, r.license, r["at"]) for r in find_licenses(_docs(spark, [f"Some. {t}. 7 more" for t in wanted])).collect()}
    assert {(i, name) for i, name, _ in found} == {(i, name) for i, name in enumerate(wanted.values()) if name}
    assert (0, "Apache-2.0", 2) in found


def test_licenses_in_other_surroundings_and_slightly_changed(spark):
    """One word of each notice changed, and names between words of all kinds."""
    notices = []
    for text in TEMPLATES.values():
        words = text.split()
        notices += [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(len(words))]
    names = [" ".join([*_words(5, i), "released under the MIT License", *_words(5, 1000 + i)]) for i in range(300)]
    names += [" ".join([*_words(5, i), "distributed under GPLv3", *_words(5, 1000 + i)]) for i in range(300, 600)]
    found = {r.doc_id: r.license for r in find_licenses(_docs(spark, names + notices)).collect()}
    assert [found.get(i) for i in range(600)] == ["MIT"] * 300 + ["GPL-3.0"] * 300
    assert len(found) == len(names) + len(notices)


def test_fingerprints(spark):
    base = _words(600, 5)
    rows = [(" ".join(base), " ".join(base)), (" ".join(base), " ".join(_words(50, 6) + base)), (" ".join(base), " ".join(_words(600, 7))), (None, ""), ("a", "a b")]
    df = spark.createDataFrame(rows, "text string, other string")
    alike = [r[0] for r in with_fingerprint(with_fingerprint(df), "other", "o").select(likeness("fingerprint", "o")).collect()]
    assert alike[0] == 1 and 0.75 < alike[1] < 1 and alike[2] < 0.05 and alike[3:] == [1, 0]


def test_fingerprints_show_short_passages_in_long_texts(spark):
    passage = _words(60, 8)
    long = [" ".join([f"{side}{i}" for i in range(9000)] + passage + [f"{side}{i}" for i in range(9000, 12000)]) for side in "ab"]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame([tuple(long)], "text string, other string")), "other", "o")
    row = df.select("fingerprint", "o").first()
    left, right = (dict(zip(x.hashes, x.places)) for x in row)
    shared = sorted(left[h] for h in left.keys() & right.keys())
    assert len(shared) > 15 and all(left[h] == right[h] for h in left.keys() & right.keys())
    assert shared[0] < 9000 + SPAN and shared[-1] > 9060 - 2 * SPAN


def test_empty_tables(spark):
    docs = _docs(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    made = [
        near_duplicates(docs), drop_near_duplicates(docs), pack_documents(docs), drop_repeated_passages(docs), mix_sources(docs), find_personal_data(docs),
        judge_documents(docs, labels), score_quality(docs, labels), find_licenses(docs), with_fingerprint(docs),
    ]
    assert all(df.isEmpty() for df in made)
