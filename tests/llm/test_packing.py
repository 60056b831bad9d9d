"""Packing as a round trip: the pieces put together again are the tokenizer's own ids."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tunestar.llm import packing
from tunestar.llm.common import table, tokenizer_file

tokenizers = pytest.importorskip("tokenizers")


def check(rows, texts, length):
    own = tokenizers.Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(bytes(r["tokens"]), "<u4").tolist()
        assert len(ids) == r["length"] > 0
        docs[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert docs.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids = [t for _, part, _ in sorted(docs[i]) for t in part]
        assert ids == own.encode(text or "", add_special_tokens=False).ids + [1] and len(ids) == docs[i][0][2]
    for number, pieces in sequences.items():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end == length or number == max(sequences)
    assert sorted(sequences) == list(range(len(sequences)))


@pytest.mark.parametrize("length", [7, 2048])
def test_round_trip(spark, sf0001, length):
    texts = [None, "", " ", "é ÉA\tb c\x1cd\n\n x<|endoftext|>y 's", "word " * 9000, "ΟΔΟΣ ΟΔΟΣ.", "same", "same"]
    texts += [r["text"] for r in table(spark, sf0001, "documents").select("text").collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(5)
    check(packing.pack(docs, tokenizer_file("word_bpe_49k.json"), length).collect(), texts, length)


def test_tokens_with_a_full_memory_and_with_white_space(monkeypatch):
    texts = [f"Word{'abcdefghij'[i % 10] * (i // 10)} x{i}, again\tAgain. " for i in range(200)] + ["", " "]
    for file in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        own = tokenizers.Tokenizer.from_file(tokenizer_file(file))
        tokens = packing.WordTokens(tokenizer_file(file))
        with monkeypatch.context() as context:
            for limit in ("STEMS", "COMMON"):
                context.setattr(packing, limit, 20)
            for at in (0, 50, 100, 150, 0):
                some = texts[at:at + 52]
                ids, sizes = tokens.of(pa.array(some))
                wanted = [own.encode(t, add_special_tokens=False).ids for t in some]
                assert ids.tolist() == [i for w in wanted for i in w] and sizes.tolist() == [len(w) for w in wanted]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
