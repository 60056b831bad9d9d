"""Document measures against plain Python, and limits that follow their group."""

from __future__ import annotations

import re

from tunestar.llm import quality
from tunestar.llm.common import stored, table


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered)


ODD = [None, "", " \n\t", "a b c d e", "a b c d e a b c d e", "x " * 500, "é ß 😀\n\n#*\n#*\n #*", "a\nb\na\nb\r\nb\r", "1 2 3 4 5 6 " * 3 + "z"]


def measured(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words string")
    return stored(quality.measure(docs), "test-measures")


def test_measures_match_plain_python(spark, sf0001):
    texts = ODD + [r["text"] for r in table(spark, sf0001, "documents").select("text").collect()]
    got = measured(spark, [(i, t, None, "s", "w") for i, t in enumerate(texts)]).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        s = row["stats"]
        assert (s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"], s["n_repeat_words"]) == by_hand(text), text


def test_limits_follow_each_group(spark):
    plain = " ".join(f"word{i}" for i in range(40))
    long_words = " ".join(f"{'lengthy' * 4}{i}" for i in range(40))
    rows = [(i, f"{plain} {i}", "en", "a", "") for i in range(300)] + [(1000 + i, f"{long_words} {i}", "xx", "b", "") for i in range(300)]
    rows += [(5000, long_words, "en", "a", ""), (5001, long_words, "xx", "b", ""), (5002, long_words, None, None, ""), (5003, "few", "en", "a", "")]
    kept = {r["doc_id"]: r["quality"]["kept"] for r in quality.judge(measured(spark, rows)).collect()}
    assert [kept[i] for i in (0, 1000, 5000, 5001, 5002, 5003)] == [True, True, False, True, True, False]
    assert sum(kept.values()) == 602


def test_junk_does_not_set_its_own_limit(spark):
    # The texts are made up for the test, the junk ones deliberately spoiled.
    rows, junk = [], set()
    for group, every in (("tenth", 10), ("fifth", 5)):
        for i in range(400):
            words, doc_id = [f"{'abcdefgh'[:2 + (i + k) % 7]}{k}" for k in range(30 + i % 50)], len(rows)
            if i % every == 0:
                junk.add(doc_id)
                words = ([w + "###" for w in words], [w for word in words for w in (word, "|")], list("abcdefghijklmnopqrst"))[i // every % 3]
            rows.append((doc_id, " ".join(words), "en", group, ""))
    judged = quality.judge(measured(spark, rows)).collect()
    assert {r["doc_id"] for r in judged if not r["quality"]["kept"]} == junk


def test_limits_of_a_group_grow_into_its_own(spark):
    """Where group and language differ, each further document moves the limits a little, without a jump at any size."""
    def upper(n):
        rows = [(i, " ".join(f"{'ab' * (i % 5 + 1)}{k}" for k in range(20)), "en", "wide", "") for i in range(500)]
        rows += [(1000 + i, " ".join(f"{'lengthy' * (2 + i % 5)}{k}" for k in range(20)), "en", "long", "") for i in range(n)]
        found = quality.group_limits(measured(spark, rows)).where("source = 'long'").first()
        return found["limits"]["word_length"]["high"]

    limits = [upper(n) for n in (40, 195, 205, 800)]
    assert limits == sorted(limits) and limits[2] - limits[1] < 0.2 * (limits[3] - limits[0])


def test_no_rows(spark):
    assert quality.judge(measured(spark, [])).count() == 0
