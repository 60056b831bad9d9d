"""Language identification: held-out accuracy, and scores worked out by hand."""

from __future__ import annotations

import math
from zlib import crc32

import pytest

from tunestar.llm import language
from tunestar.llm.common import table
from tunestar.llm.queries import text_languages

# Made-up sentences.
SMALL = [("en", "the cat and the dog"), ("de", "die Katze und der Hund"), ("de", None), (None, "le chat"), ("en", "!?")]


@pytest.fixture(scope="module")
def small(spark):
    return language.learn(spark.createDataFrame([(lang, text, 1) for lang, text in SMALL], "lang string, text string, n int"))


def test_held_out_documents(spark, sf001):
    rows = {r["doc_id"]: r for r in text_languages(spark, sf001).collect()}
    docs = table(spark, sf001, "documents").collect()
    assert rows.keys() == {r["doc_id"] for r in docs}
    held_out = [r for r in docs if crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert {r["doc_id"] for r in held_out} == {i for i, r in rows.items() if r["held_out"]}
    asked = [r for r in held_out if r["lang"] and r["text"] and any(c.isalpha() for c in r["text"])]
    right = sum(rows[r["doc_id"]]["lang_pred"] == r["lang"] for r in asked)
    assert len(asked) > 100 and right >= 0.97 * len(asked)
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_known_words_use_their_frequency(small):
    assert small.names == ["de", "en"]
    missing = math.log10(2 / language.ENTRIES) - 1
    assert small.of_word("the").tolist() == pytest.approx([missing, math.log10(2 / 5)])
    assert small.of_word("hund").tolist() == pytest.approx([math.log10(1 / 5), missing])


def test_unknown_words_fall_back_to_the_longest_known_letters(small):
    missing = math.log10(2 / language.ENTRIES) - 1
    german = ("die", "katze", "und", "der", "hund")
    # Of the runs in " hundi ", five characters long, only " hund" was learned, once, and only in German.
    assert small.of_word("hundi").tolist() == pytest.approx([math.log10(1 / sum(len(w) - 2 for w in german)), missing])
    # Of "zx", no run but the letter "z" is known.
    assert small.of_word("zx").tolist() == pytest.approx([math.log10(1 / sum(map(len, german))), missing])
    assert small.of_word("漢").tolist() == [0, 0]


def test_texts_add_up_their_words(small):
    words = ["the", "hundi", "zx", "漢", "katze", "the"]
    model = language.Languages(small.names, small.words, small.letters, small.scores)
    for text in ("the-hundi zx 漢 Katze, the", "the zx-hundi 漢 the katze"):  # the second one has old and new strings
        best, *others = sorted(sum(model.of_word(w) for w in words), reverse=True)
        assert model.of(text)[1] == pytest.approx(1 / (1 + sum(10 ** (s - best) for s in others)))


def test_odd_texts(spark, small):
    texts = [None, "", " 12 ?!", "the", "the", "DER HUND", "x" * 200_000, "und " * 50_000]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(3)
    rows = {r["doc_id"]: (r["lang"], r["score"]) for r in language.identify(docs, small).collect()}
    assert [rows[i] for i in range(3)] == [("und", 0.0)] * 3
    assert rows[3] == rows[4] and rows[3][0] == "en" and rows[5][0] == rows[7][0] == "de" and 0 <= rows[6][1] <= 1


def test_the_model_stays_within_its_bound(spark):
    docs = spark.createDataFrame([("en", " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500))), ("de", "a b")], "lang string, text string")
    model = language.learn(docs, entries=100)
    assert len(model.words) <= 100 and all(sum(len(r) == n for r in model.letters) <= 100 for n in range(1, 6))


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.learn(empty)
    assert language.identify(empty, model).count() == 0
    assert language.identify(spark.createDataFrame([(1, "a")], "doc_id long, text string"), model).first()["lang"] == "und"
