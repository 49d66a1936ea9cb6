import random
import re

from fleetpulse.llm.licenses import PASSAGES, PHRASES, scan_licenses


def test_every_statement_is_found_where_it_stands(spark):
    rng = random.Random(4)
    pool = [*PHRASES, "mit", "nc", "cc by", "license", "apache license", "é", "version 2"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choice(pool) for _ in range(rng.randint(0, 30))).upper() for _ in range(200)]
    texts += [None, "", "cc by nc by nc cc by nc", "pad " * 40000 + "CC BY-NC"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    for r in scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(at), max(at)) if at else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_passages_with_changed_words_are_found(spark):
    rows = [(i, f"/* Copyright X. {p.replace(' of ', ', of ')} ... */", label) for i, (label, p, _) in enumerate(PASSAGES)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, want string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert all(got[i].labels == label and got[i].n_base == 0 for i, _, label in rows)
    plain = spark.createDataFrame([(1, "a license to use this software free of charge"), (1, None)], "doc_id long, text string")
    assert [r.labels for r in scan_licenses(plain).collect()] == ["", ""]
    assert scan_licenses(plain.limit(0)).count() == 0


def test_notices_of_one_family_are_told_apart(spark):
    begin = "This work is licensed under a Creative Commons "
    notices = {
        begin + "Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        begin + "Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
        begin + "Attribution 4.0 International License.": "cc-by",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation": "agpl",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == dict(enumerate(notices.values()))
