"""Token alignment against a comparison of all ends, text by text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tunestar.llm import alignment
from tunestar.llm.common import table, tokenizer_file
from tunestar.llm.queries import token_alignment

pytest.importorskip("tiktoken")
pytest.importorskip("sentencepiece")
tokenizers = pytest.importorskip("tokenizers")

ODD = [None, "", " ", "a", "a  b\t\tc \n\n d <s> </s> <unk> <0x41> <|endoftext|>", "x▁y", "éé \U0001F600 漢字", "﻿x \x00 \x1c",
       "same text", "same text", "word " * 9000, "x  y ▁z a. b\n c " * 3000, "a" * 5000, " " * 3000]


def by_hand(texts):
    """Rows of the report, put together token by token with the tokenizers' own files."""
    a_side = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    a_bytes = alignment.tokens_of(tokenizer_file("byte_bpe_50k.tiktoken")).bytes
    b_side = alignment.tokens_of(tokenizer_file("piece_bpe_32k.model"))
    rows, counts = [], Counter()
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode([text])[0] if text else []
        sides = [a_bytes[i] for i in a], [b_side.bytes[i] for i in b]
        if not text or any(b"".join(s) != b" " + text.encode() for s in sides):
            rows.append(([], []))
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in sides]
        common, groups, at_a, at_b = set(ends[0]) & set(ends[1]), [], 0, 0
        for end in sorted(common):
            to_a, to_b = ends[0].index(end, at_a) + 1, ends[1].index(end, at_b) + 1
            groups.append((a[at_a:to_a], b[at_b:to_b]))
            at_a, at_b = to_a, to_b
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        rows.append((groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = []
    for i, (groups, links) in enumerate(rows):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                    sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


def test_report_equals_brute_force(spark, sf0001, tmp_path):
    texts = ODD + [r["text"] for r in table(spark, sf0001, "documents").select("text").collect()]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, a_ids int").repartition(5)
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, token_alignment(spark, str(tmp_path)).collect())) == by_hand(texts)


def test_common_ends_of_random_lists():
    rng = random.Random(3)
    for size in (2, 5, 40, 400):
        for _ in range(50):
            a, b = (np.array(sorted({0, 1000, *rng.sample(range(1000), size)})) for _ in range(2))
            found_a, found_b = alignment.common_ends(a, b, np.array([0, len(a) - 1]), np.array([0, len(b) - 1]))
            assert a[found_a].tolist() == b[found_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_tokens_put_together_give_the_text(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    for row in alignment.align(docs, *files).collect():
        text = ODD[row["doc_id"]]
        assert sum(row["a_sizes"]) == len(row["a_ids"]) and sum(row["b_sizes"]) == len(row["b_ids"])
        if row["a_ids"]:
            for file, ids in zip(files, (row["a_ids"], row["b_ids"])):
                assert b"".join(alignment.tokens_of(file).bytes[i] for i in ids).decode() == " " + text
        else:
            assert not text or "▁" in text


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment(spark, str(tmp_path)).collect() == []
