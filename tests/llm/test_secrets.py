"""Secret spans against the plain patterns, and entropy against direct computation.

All keys and passwords here are invented for the tests.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from tunestar.llm import secrets
from tunestar.llm.common import table


def by_hand(text):
    text, out = text or "", []
    key = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "(password|passwd|secret|token|api_?key)")
    for m in re.finditer(key + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        out += [("assign", *m.span())] if len(m[2]) >= 6 else []
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


ODD = [None, "", "token=", "TOKEN: 'abc12'", "paſſword=abcdefgh toKen=abcdefgh", "secret=password=longvalue1", "😀 api_key = \"a.b.c.d/e\"",
       "AKIAAKIA" + "A1" * 9, "0" * 23, "0" * 24 + "g" + "ab" * 12, "apikey:x token:abcdef"]


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = docs.withColumn("found", secrets.secret_spans(F.col("text"))).withColumn("clean", secrets.redacted(F.col("text"), F.col("found")))
    return [([tuple(s) for s in r["found"]], r["clean"]) for r in rows.orderBy("doc_id").collect()]


def test_shapes_match_the_patterns(spark, sf0001):
    texts = ODD + [r["text"] for r in table(spark, sf0001, "documents").select("text").collect()]
    for text, (found, _) in zip(texts, scan(spark, texts), strict=True):
        assert [s for s in found if s[0] != "entropy"] == by_hand(text), text


def test_random_keys_are_found_and_excused(spark):
    rng = random.Random(3)
    key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40))
    texts = [f"use {key} here", "see 123e4567-e89b-12d3-a456-426614174000", "antidisestablishmentarianism2024", f"x{key}EXAMPLE", f"secret={key}"]
    (one, clean), (uuid, _), (word, same), (sample, _), (known, hidden) = scan(spark, texts)
    assert [s[0] for s in one] == ["entropy"] and key[5:35] not in clean and clean.startswith("use ") and clean.endswith(" here")
    assert uuid == word == sample == [] and same == texts[2]
    assert [s[0] for s in known] == ["assign"] and hidden == "[secret]"


def test_keys_beside_excused_strings_are_found(spark):
    rng = random.Random(5)
    some = lambda n, chars=string.ascii_letters + string.digits: "".join(rng.choice(chars) for _ in range(n))
    key, uuid, digest = some(40), "123e4567-e89b-12d3-a456-426614174000", f"{some(20)}/{some(22)}="
    beside = [f"AKIA{some(16, string.ascii_uppercase)}/{key}", f"v1/{uuid}/{key}", f"{key}/{uuid}", f"example/{key}", f"{key}/my-sample/x1",
              f"sha256-{digest}/{key}", f"{some(30, '0123456789abcdef')}/{key}"]
    for text, (found, clean) in zip(beside, scan(spark, beside), strict=True):
        assert "entropy" in [s[0] for s in found] and key[5:35] not in clean and key[:12] not in clean and key[-12:] not in clean, text
        assert uuid not in text or uuid in clean
    samples = [f"{some(12)}/{some(7)}/{some(9)}EXAMPLEKEY", f"a/{key}example/b", f"sha256-{digest}", f"sha1={some(40, '0123456789abcdef')[:20]}"]
    assert [found for found, _ in scan(spark, samples)] == [[]] * len(samples)


def test_overlapping_stretches_are_reported_whole():
    key = "0123456789ABCDEF9876" + "FEdcBXkQ7mZpL2vRt9WsYhJ4"  # looks random as hex digits first, then as base 64
    (kind, start, end), = secrets.find_secrets(f"use {key} here")
    assert kind == "entropy" and (start, end) == (4, 4 + len(key))


def test_windows_match_direct_entropy():
    rng = random.Random(9)
    for _ in range(60):
        run = "".join(rng.choice("abcdef0123456789" if rng.random() < 0.5 else "aabbccXY12zz") for _ in range(rng.randint(20, 70)))
        flagged = set()
        for members, musts, least in secrets.CLASSES:
            for i in range(len(run) - 19):
                w = run[i:i + 20]
                bits = -sum(c / 20 * math.log2(c / 20) for c in Counter(w).values())
                if set(w) <= members and all(any(map(m, w)) for m in musts) and bits >= least - 1e-9:
                    flagged |= set(range(i, i + 20))
        assert {k for s, e in secrets.random_stretches(run) for k in range(s, e)} == flagged
