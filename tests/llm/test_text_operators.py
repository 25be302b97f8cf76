"""Text corpus operators on small tables, against plain Python versions of their rules. All texts are made up, except for the official licence notices."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from tickwise.llm import (decontamination, jobs, language_id, language_model, licenses, mixing, ngram_join, quality_rules,
                          rule_ensemble, sanitisation, warc)
from tickwise.session import Workspace
from tickwise.sources.tables import read_table

PROSE = "The quick brown fox jumps over the lazy dog near the old stone bridge while seven grey geese fly home."
OTHER = "Many small boats left the quiet harbour early, because the fishers had heard of a storm from the north."
BASE = " ".join(f"{PROSE} {OTHER} part {i} ends here." for i in range(6))
ODD = [(1, PROSE), (2, None), (3, ""), (4, " \t\n "), (5, PROSE), (5, PROSE), (None, OTHER), (6, "Ünïcode 漢字 ok"), (7, BASE),
       (8, BASE + " One more closing sentence."), (9, "word " * 3000), (10, "a"), (11, PROSE.upper())]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, spans string, __words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with further columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "en", None if i == 1 else "a", "x", "y", "z") for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_line_cleaning(docs, empty):
    def repeats(w):
        windows = Counter(zip(w, w[1:], w[2:]))
        return len({i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)})

    want = sorted(((i, len(words(t)), repeats(words(t)), len(words(t)) < 50 or 2 * repeats(words(t)) > len(words(t)))
                   for i, t in ODD), key=str)
    found = quality_rules.clean_lines(docs)
    assert rows(found, "doc_id", "n_words", "n_repeat_words", "base_failed") == want
    assert quality_rules.clean_lines(empty).count() == 0


def test_menus_and_notices_are_removed(spark):
    text = f"Home | News | Sport | About | Contact\n{OTHER}\nAll rights reserved.\n{PROSE}"
    df = spark.createDataFrame([(text,)], "text string")
    assert quality_rules.clean_lines(df, min_words=5).first()["clean_text"] == f"{OTHER}\n{PROSE}"


def test_benchmark_overlap(spark, docs, empty):
    items = [("p", PROSE), ("short", "漢字 OK"), ("none", None), ("blank", "--"), ("o", OTHER)]
    table = spark.createDataFrame(items, "item_id string, text string")

    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    want = []
    for i, t in ODD:
        w, hit, found = plain(t), set(), set()
        for name, item in items:
            own = plain(item)
            for k in range(max(1, len(own) - 12) if own else 0):
                part = own[k:k + 13]
                for at in range(len(w) - len(part) + 1):
                    if w[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found.add(name)
        want.append((i, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    columns = "doc_id", "n_words", "n_hit", "items", "contaminated"
    assert rows(decontamination.benchmark_overlap(docs, table, ["doc_id"]), *columns) == sorted(want, key=str)
    assert decontamination.benchmark_overlap(empty, table, ["doc_id"]).count() == 0
    assert decontamination.benchmark_overlap(docs, table.limit(0), ["doc_id"]).agg(F.sum("n_hit")).first()[0] == 0


def test_near_copies(docs, empty):
    def shingles(text):
        w = words(lower(text))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for _, t in ODD]
    group = list(range(len(ODD)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((ODD[k][0] for k in range(len(ODD)) if group[k] == g and ODD[k][0] is not None), default=None)
                for g in group}
    want = sorted(((ODD[k][0], len(sets[k]), smallest[group[k]]) for k in range(len(ODD))), key=str)
    assert rows(ngram_join.similar_groups(docs, ["doc_id"]), "doc_id", "n_shingles", "component_id") == want
    assert ngram_join.similar_groups(empty, ["doc_id"]).count() == 0


def test_near_copies_in_families_of_cut_and_extended_texts(spark):
    draw = random.Random(5)

    def fresh(n):
        return [f"w{draw.randrange(10**9)}" for _ in range(n)]

    texts = []
    for family in range(300):
        common, rare = fresh(64), fresh(24)
        own = [rare + common, common + rare + fresh(8), rare + fresh(60)]
        for _ in range(draw.randrange(6)):
            base = draw.choice(own)
            cut = draw.randrange(len(base) // 5)
            own.append(draw.choice([base[cut:], base[:len(base) - cut], base + fresh(cut), fresh(cut) + base,
                                    base[cut:] + base[:cut], common + fresh(cut)]))
        texts += [(family, words) for words in own]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for _, w in texts]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(max(0, a - 9), a):
            if texts[a][0] == texts[b][0] and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = group[:max(0, a - 9)] + [new if g == old else g for g in group[max(0, a - 9):]]
    df = spark.createDataFrame([(i, " ".join(w)) for i, (_, w) in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_groups(df, ["doc_id"]).collect()}
    assert [i for i in got if got[i] != group[i]] == []


def test_one_document_of_every_group_stays(spark):
    rows_in = [(None, PROSE), (None, OTHER), (None, OTHER), (1, BASE), (1, f"{OTHER} {PROSE}"), (None, BASE), (2, BASE.upper()), (3, "")]
    df = spark.createDataFrame(rows_in, "doc_id bigint, text string")
    want = [(None, PROSE), (None, OTHER), (1, BASE), (1, f"{OTHER} {PROSE}"), (3, "")]
    assert rows(corpus_pipeline.one_of_each(spark, df, ""), "doc_id", "text") == sorted(want, key=str)


def test_mix_reaches_targets(spark, docs, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 97).cast("int")).alias("text"))
    # Small blocks, so that several rounds are needed.
    mix = mixing.mix_sources(many, ["doc_id", "source"], block_rows=100)
    assert mix.where("taken > 2 * size or taken % greatest(size, 1) <> 0").isEmpty()
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] / r["target"] - 1) < 0.01
    again = mixing.mix_sources(many.repartition(7), ["doc_id", "source"], block_rows=100)
    assert rows(mix, "doc_id", "taken") == rows(again, "doc_id", "taken")
    assert mixing.mix_sources(docs, ["doc_id"]).count() == len(ODD)
    assert mixing.mix_sources(empty, ["doc_id"]).count() == 0


def test_mix_leaves_out_documents_it_takes_nothing_from(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"),
                                   F.repeat(F.lit("w "), (F.col("id") % 97).cast("int")).alias("text"))
    mix = corpus_pipeline.mixed(spark, docs, "")
    assert not mix.isEmpty() and mix.where("taken = 0").isEmpty()


def test_quality_rules_are_learnt(docs, empty):
    train = docs.sparkSession.createDataFrame(
        [(i, f"{PROSE} {i} {OTHER}" if i % 2 else f"#{i} ** $$ buy | now | {i} ##", i % 2) for i in range(200)],
        "doc_id bigint, text string, quality int")
    model = rule_ensemble.fit_quality(train, train.select("doc_id", "quality"), F.col("doc_id") < 150)
    scored = rule_ensemble.with_features(train.where("doc_id >= 150")).withColumn("score", model.score())
    assert scored.where((F.col("score") >= 0.7).cast("int") != F.col("quality")).isEmpty()
    assert rule_ensemble.with_features(docs).where(model.score().between(0, 1)).count() == len(ODD)
    assert rule_ensemble.fit(rule_ensemble.with_features(empty).withColumn("label", F.lit(1))).weights == ()


def test_languages(spark, docs, empty):
    texts = [(PROSE, "en"), (OTHER, "en"), ("Der schnelle Fuchs springt über den faulen Hund und läuft nach Hause.", "de"),
             ("Viele kleine Boote verließen früh den ruhigen Hafen, weil ein Sturm aufzog.", "de"), ("x", None)]
    model = language_id.fit(spark.createDataFrame(texts, "text string, lang string"))
    new = spark.createDataFrame([("the boats and the bridge",), ("der Hund und die Boote",), ("123 -",), (None,)], "text string")
    assert [r[0] for r in language_id.identify(new.withColumn("t", F.col("text")), model).select("lang_pred").collect()] \
        == ["en", "de", "und", "und"]
    assert language_id.identify(docs, model).count() == len(ODD)
    nothing = language_id.fit(empty)
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_language_model_backs_off(spark, docs, empty):
    df = spark.createDataFrame([(1, "a b c"), (2, "a b d"), (3, None)], "doc_id int, text string")
    # Of six words two are a; only the pair a b is known from the other text, where b always follows a.
    known = (2 / 6) * (1 / 1) * 0.4 * (1 / 6)
    got = {r["doc_id"]: r["log2_score"] for r in language_model.backoff_scores(df, ["doc_id"]).collect()}
    assert 2 ** got[1] == pytest.approx(known, rel=1e-4) and 2 ** got[2] == pytest.approx(known, rel=1e-4)
    assert got[3] is None
    assert language_model.backoff_scores(docs, ["doc_id"]).count() == len(ODD)
    assert language_model.backoff_scores(empty, ["doc_id"]).count() == 0


def test_language_model_counts_every_word_exactly(spark, monkeypatch):
    # A single frequent word and many rare ones, more than would fit into a small table of shared counts.
    n = 60_000
    df = spark.range(0, n, 1000).select("id", F.concat(F.lit("the "), F.array_join(F.transform(
        F.sequence("id", F.col("id") + 999), lambda i: F.concat(F.lit("w"), i.cast("string"))), " ")).alias("text"))
    monkeypatch.setattr(language_model, "FREQUENT", 2000, raising=False)
    n_all, docs_n = n * 1001 // 1000, n // 1000
    want = math.log2(docs_n / n_all) + 1000 * math.log2(0.4 / n_all)
    scores = [r["log2_score"] for r in language_model.backoff_scores(df, ["id"]).collect()]
    assert len(scores) == docs_n and scores == pytest.approx([want] * docs_n, abs=0.5)


def test_personal_data_and_revealing_terms(spark, docs, empty):
    # Invented people and addresses.
    said = ["Ask Zorblatt at zb@example.com today", "zb@example.com is read by Zorblatt only",
            "Letters for Zorblatt go to zb@example.com soon", "Call +1 (555) 010-9999 or 10.0.0.1 not 300.1.1.1",
            "Card 4111 1111 1111 1111 is a test number", "Zorblatt was here"] + [f"Today is day {i} only soon" for i in range(60)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(said)], "doc_id int, text string")
    found = sanitisation.personal_spans(df)
    clean = found.orderBy("doc_id").select(sanitisation.redacted(F.col("text"), F.col("spans")).alias("t"))
    assert [r[0] for r in clean.limit(7).collect()] == [
        "Ask <TERM> at <EMAIL> today", "<EMAIL> is read by <TERM> only", "Letters for <TERM> go to <EMAIL> soon",
        "Call <PHONE> or <IP> not 300.1.1.1", "Card <CARD> is a test number", "<TERM> was here", said[6]]
    assert sanitisation.personal_spans(docs).where(F.size("spans") > 0).isEmpty()
    assert sanitisation.personal_spans(empty).count() == 0


def test_copies_hide_no_revealing_terms(spark):
    # Invented people and addresses.
    said = ["Ask Zorblatt at zb@example.com today", "zb@example.com is read by Zorblatt only",
            "Letters for Zorblatt go to zb@example.com soon"] + [f"Today is day {i} only soon" for i in range(60)]
    far = " and so on" * 10

    def terms(texts):
        df = spark.createDataFrame([(t,) for t in texts], "text string")
        return {r["term"] for r in sanitisation.revealing_terms(df, Workspace(spark)).collect()}

    assert "zorblatt" in terms(said)
    assert terms(said * 10) == terms(said)
    near_copies = [f"{t}{far} {i}" for t in said[:3] for i in range(10)]
    assert "zorblatt" in terms(near_copies + said[3:])


def test_licences(docs, empty):
    text = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction. Something else. The above "
            "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
            "Software.\n\nAll rights reserved.")
    df = docs.limit(1).withColumn("text", F.lit(text))
    assert licenses.find_licenses(df).first()["licenses"] == ["MIT", "all-rights-reserved"]
    assert licenses.find_licenses(docs).where(F.size("licenses") > 0).isEmpty()
    assert licenses.find_licenses(empty).count() == 0


GPL_NOTICE = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""
MIT_NOTICE = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


def test_official_licence_notices(spark):
    texts = [(GPL_NOTICE, ["GPL-3.0"]), (MIT_NOTICE, ["MIT"]), (re.sub("(?m)^", " * ", MIT_NOTICE), ["MIT"])]
    df = spark.createDataFrame(texts, "text string, want array<string>")
    assert [r["licenses"] for r in licenses.find_licenses(df).collect()] == [want for _, want in texts]


def test_licence_lines_below_unpunctuated_lines(spark):
    texts = [("left from from\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]), ("%%% end %%%\nAll rights reserved.\nnext", ["all-rights-reserved"]),
             ("a title\n# Released under\n# the MIT License\nmore", ["MIT"]), ("Of all rights reserved seats. All rights. Reserved.", []),
             ("Released under the MIT License. All rights reserved.", ["MIT", "all-rights-reserved"])]
    df = spark.createDataFrame(texts, "text string, want array<string>")
    assert [r["licenses"] for r in licenses.find_licenses(df).collect()] == [want for _, want in texts]


def test_archive_round_trip(spark):
    long = "<p>ü</p>" * 200
    pages = [(1, "u1", long), (2, "u2", long), (3, None, "short"), (4, "u4", "short"), (None, "u5", long), (6, "u6", None)]
    ws = Workspace(spark)
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), ws)
    sha = hashlib.sha1(long.encode()).hexdigest()
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_records(ws).collect()}
    assert got[1] == (1800, sha, "revisit", 2) and got[2] == (1800, sha, "response", None)
    assert got[None] == (1800, sha, "revisit", 2) and got[3][2] == got[4][2] == "response" and got[6][0] == 0
    assert ws.read("payloads").count() == 3
    for r in warc.restore(ws).collect():
        head, body = bytes(r["record"]).split(b"\r\n\r\n", 1)
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head + b"\r\n\r\n" == r["header"].encode() and len(body) == size + 4 and body[size:] == b"\r\n\r\n"


def test_common_licences_are_recognised(spark):
    # Official notices, and short forms as projects write them.
    texts = [
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
         "conditions are met:", ["BSD"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed "
         "with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
         "published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.\n\nThis "
         "program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\n"
         "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.", ["GPL-2.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]), ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("Licensed under the MIT license.", ["MIT"]), ("The committee talked about the MIT license for an hour.", []),
        ("This project is released under the terms of the\nApache License 2.0.", ["Apache-2.0"])]
    found = licenses.find_licenses(spark.createDataFrame([(t,) for t, _ in texts], "text string")).collect()
    assert [r["licenses"] for r in found] == [want for _, want in texts]


def test_backoff_scores_equal_a_plain_version(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abcdefgh", [9, 5, 3, 2, 1, 1, 1, 1], k=rng.randrange(1, 30))) for _ in range(80)]
    texts += ["a b a c a d a e", "x y", "x y x z x w", texts[0], "", None]
    count = [Counter(words(t)) for t in texts]
    pairs = [Counter(zip(words(t), words(t)[1:])) for t in texts]
    all_words, all_pairs = sum(count, Counter()), sum(pairs, Counter())
    total = sum(all_words.values())
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r["log2_score"] for r in language_model.backoff_scores(df.repartition(3), ["doc_id"]).collect()}
    for k, text in enumerate(texts):
        w = words(text)
        want = [math.log2(all_words[w[0]] / total)] if w else None
        for a, b in zip(w, w[1:]):
            others = all_pairs[a, b] - pairs[k][a, b]
            want.append(math.log2(others / (all_words[a] - count[k][a]) if others else 0.4 * all_words[b] / total))
        assert got[k] == (None if want is None else pytest.approx(sum(want), rel=1e-4))


def test_prose_of_all_scripts_stays(spark):
    # Made-up paragraphs: one mentions a phrase that notices use, one ends its sentences with a danda.
    paragraph = " ".join(f"{PROSE} {OTHER} Number {i}." for i in range(3)) + " Readers subscribe to such stories."
    hindi = "यह एक लंबा वाक्य है जो किसी पुराने शहर की कहानी कहता है। " * 8
    hindi = " ".join(f"{w}{i % 9}" if i % 13 == 5 else w for i, w in enumerate(hindi.split()))
    notice = "Subscribe to our newsletter today. " + "Click here to read more now.\n" * 12
    df = spark.createDataFrame([(1, paragraph), (2, hindi), (3, notice)], "doc_id int, text string")
    found = {r["doc_id"]: r for r in quality_rules.clean_lines(df, max_repeat_percent=100).collect()}
    assert [found[k]["n_clean_words"] for k in (1, 2, 3)] == [len(words(paragraph)), len(words(hindi)), 0]
    assert [found[k]["kept"] for k in (1, 2, 3)] == [True, True, False]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_archive_job_over_the_tables(spark, sf):
    root = data_dir(sf)
    pages = {r["page_id"]: (r["html"] or "").encode() for r in read_table(spark, root, "pages").collect()}
    last = {}
    for page, payload in pages.items():
        last[payload] = max(page, last.get(payload, page))
    want = []
    for page, payload in pages.items():
        revisit = len(payload) >= 1000 and last[payload] != page
        want.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last[payload] if revisit else None))
    assert sorted(map(tuple, jobs.page_archive(spark, root).collect())) == sorted(want)
