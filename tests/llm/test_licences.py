"""Phrases against plain Python, and labels of the notices."""

from __future__ import annotations

import re
import string

from tunestar.llm import licences
from tunestar.llm.common import table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(label, i) for phrase, label in licences.PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    return [r["licences"] for r in licences.scan_licences(docs).orderBy("doc_id").collect()]


def test_places_match_plain_python(spark, sf0001):
    texts = [None, "", "...", "CC BY", "cc by cc by-cc BY 4.0", "all rights reserved all rights reserved", "General  Public\nLicense", "ccc by", "É all.rights!reserved"]
    texts += [r["text"] for r in table(spark, sf0001, "documents").select("text").collect()]
    for text, got in zip(texts, scan(spark, texts), strict=True):
        assert (got["n_words"], sorted((p["label"], p["first_word"]) for p in got["places"])) == by_hand(text), text
        assert {p["label"] for p in got["places"]} <= set(got["labels"]) and 0 <= got["score"] <= 1


def test_notices_are_named_and_scattered_words_are_not(spark):
    filler = "some words of a file that names nothing " * 40
    notices = [notice for _, _, notice in licences.TEMPLATES]
    scattered = " filler ".join("licensed under the apache license version 2 0".split()) + " apache license"
    found = scan(spark, [filler + n + " " + filler for n in notices] + [filler, scattered] + [filler] * 30)
    for (label, _, _), got in zip(licences.TEMPLATES, found, strict=False):
        assert label in got["labels"]
    assert found[len(notices)]["labels"] == [] and "apache-2.0" not in found[len(notices) + 1]["labels"]


def test_headings_and_identifiers_are_named(spark):
    filler = "some words of a file that names nothing " * 5
    texts = {"MIT License\n\nCopyright (c) 2020": "mit", "ISC License": "isc", "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: EPL-2.0": "epl",
             "/* SPDX-License-Identifier: GPL-2.0-or-later */": "gpl-2.0", "This is free and unencumbered software released into the public domain.": "unlicense",
             "CC0 1.0 Universal": "cc0-1.0", "a license to commit, SPDX identifier": None}
    for wanted, got in zip(texts.values(), scan(spark, [f"{t}\n{filler}" for t in texts]), strict=False):
        assert got["labels"] == ([wanted] if wanted else [])


def test_no_rows(spark):
    assert scan(spark, []) == []
