"""The stages on a small corpus; keys in it are invented for the test."""

from __future__ import annotations

import corpus_pipeline
from tunestar.llm import licences, reputation
from tunestar.llm.common import stored


def test_columns_named_like_results_survive(spark):
    names = ["stats", "quality", "secret_spans", "mixed", "time", "_time", "licences", "verdict_on_url", "url"]
    columns = ["doc_id", "text", "lang", "source", "n_chars", *names]
    rows = [(i, " ".join(f"w{i}x{k * k}" for k in range(40)), "en", "a", 0, *[f"{n} {i}" for n in names]) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, ""), "test-columns")
        assert out.columns == columns and out.count() == 30
        assert all(r[n] == f"{n} {r['doc_id']}" for r in out.collect() for n in names)
    assert licences.scan_licences(docs).columns == [*columns, "licences_"]
    judged = reputation.judge_urls(docs, reputation.host_reputation(spark.createDataFrame([], "host string, good boolean")))
    assert judged.columns == [*columns, "verdict_on_url_"] and judged.count() == 30


def test_stages(spark):
    def text(i, n=60):
        return " ".join(f"w{(i * 7919 + k * k) % 9973}" for k in range(n))

    rows = [(i, text(i), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(100 + i, text(i) + " end", "en", "a", 0) for i in range(5)]  # near copies
    rows += [(200, "too short", "en", "a", 0), (201, None, None, None, None), (None, text(77), "en", "b", 0), (3, text(3), "en", "b", 0)]
    rows += [(300, text(300) + " password=hunter2hunter2", "en", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stored(stage(spark, docs, ""), "test-stage")
        if name != "packing":
            assert out.schema.names == docs.schema.names
            kept.append(out.collect())
        docs = out
    good, single, hidden, mixed = ([r["doc_id"] for r in rows] for rows in kept)
    assert len(good) == 48 and not {200, 201} & set(good)
    assert sorted(single, key=str) == sorted([*range(40), 300, None], key=str)
    assert sorted(hidden, key=str) == sorted(single, key=str)
    secret = next(r for r in kept[2] if r["doc_id"] == 300)
    assert secret["text"].endswith(" [secret]") and secret["n_chars"] == len(secret["text"])
    assert set(mixed) <= set(single) and max(map(mixed.count, mixed)) <= 3
    assert docs.where("start = 0").count() == len(mixed)
