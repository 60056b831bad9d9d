"""The backoff model: matches direct computation, sums to one, and beats single words on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunestar.llm import katz
from tunestar.llm.common import table
from tunestar.llm.hashing import word_hashes


def docs_of(spark, texts, learned=lambda i: True):
    return spark.createDataFrame([(i, t, learned(i), 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, learned boolean, score int")


def tokens_of(text):
    return [*(text or "").lower().split(), "$"]


class Direct:
    """The same model with plain dictionaries."""

    def __init__(self, texts):
        chains = [["^", *tokens_of(t)] for t in texts]
        self.words = Counter(w for c in chains for w in c[1:])
        self.pairs = Counter(p for c in chains for p in zip(c, c[1:], strict=False))
        self.factor = katz.discounts(Counter(self.pairs.values()))
        self.whole = sum(self.words.values()) + 0.5 * (len(self.words) + 1)

    def own(self, w):
        return (self.words[w] + 0.5) / self.whole

    def p(self, before, w):
        after = {x: n for (b, x), n in self.pairs.items() if b == before}
        if not after:
            return self.own(w)
        total, taken = sum(after.values()), sum(n * self.factor.get(n, 1) for n in after.values())
        left = max(1 - taken / total, 1 / (total + 2))
        if w in after:
            return after[w] * self.factor.get(after[w], 1) * (1 - left) / taken
        return left * self.own(w) / (1 - sum(map(self.own, after)))


@pytest.mark.parametrize("block", [40, katz.BLOCK])
def test_scores_match_direct_computation_and_sum_to_one(spark, monkeypatch, block):
    monkeypatch.setattr(katz, "BLOCK", block)  # many blocks share words and pairs
    rng = random.Random(2)
    texts = [" ".join(rng.choice("a a a A b b c d e f g\x0bh".split(" ")) for _ in range(rng.randint(0, 12))) for _ in range(80)]
    texts += [None, "", "a a", "new words a", "b new"]
    model = Direct(texts[:80])
    for before in {b for b, _ in model.pairs}:
        assert abs(sum(model.p(before, w) for w in [*model.words, "unknown"]) - 1) < 1e-9
    scored, n = katz.scores(docs_of(spark, texts, lambda i: i < 80))
    rows = scored.orderBy("doc_id").collect()
    assert n == sum(model.words.values()) and len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        tokens = tokens_of(text)
        assert row["n_tokens"] == len(tokens) and row["n_known"] == sum(t in model.words for t in tokens)
        assert abs(row["word_score"] - sum(math.log10(model.own(t)) for t in tokens)) < 1e-9
        assert abs(row["score"] - sum(math.log10(model.p(b, w)) for b, w in zip(["^", *tokens], tokens, strict=False))) < 1e-9


def test_held_out_text_is_likelier_than_by_single_words(spark, sf0001):
    docs = table(spark, sf0001, "documents").withColumn("learned", F.col("doc_id") % 5 != 1)
    held = docs.where("NOT learned")
    out = katz.scores(docs)[0].join(held.select("doc_id"), "doc_id", "left_semi")
    total = out.agg(F.sum("score"), F.sum("word_score"), F.count("*")).first()
    assert total[2] == held.count() and total[0] > total[1]


def test_no_rows_nothing_learned_and_repeated_rows(spark):
    assert katz.scores(docs_of(spark, []))[0].count() == 0
    scored, n = katz.scores(docs_of(spark, ["x y", None], lambda i: False))
    assert n == 0 and [r["n_known"] for r in scored.collect()] == [0, 0]
    twice = docs_of(spark, ["x y"]).union(docs_of(spark, ["x y"]))
    assert [r["n_tokens"] for r in katz.scores(twice)[0].collect()] == [3, 3]
    assert len(word_hashes("A\x0bb")) == 2
