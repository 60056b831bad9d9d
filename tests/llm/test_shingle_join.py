"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest

from tunestar.llm import shingle_join
from tunestar.llm.common import table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def by_hand(rows, width, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((repr(d), len(s), least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True)))


def variants(rng, n, words, edits):
    base = [f"w{rng.randint(0, 999)}" for _ in range(words)]
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 99999)}"
        yield " ".join(copy)


@pytest.mark.parametrize(("width", "percent", "block", "one_in"), [(3, 90, 1500, 2000), (5, 80, 8, 5)])
def test_components_equal_all_pairs(spark, sf0001, monkeypatch, width, percent, block, one_in):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    monkeypatch.setattr(shingle_join, "BLOCK_SIGNATURES", 10 * block)
    rng = random.Random(width)
    texts = [None, "", "\t\n", "a", "A", "a b", "a b c", "b a", "é É", "a a a a a a", "a a a a a"]
    for words, edits in ((9, 1), (12, 2), (30, 3), (60, 4), (200, 8), (400, 12)):
        texts += variants(rng, 25, words, edits)
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [f"{passage} {next(variants(rng, 1, rng.randint(3, 40), 0))}" for _ in range(60)]
    texts += [r["text"] for r in table(spark, sf0001, "documents").select("text").collect()]
    rng.shuffle(texts)
    rows = [(i + 10, t) for i, t in enumerate(texts)] + [(None, texts[5]), (None, "only here"), (3, texts[6]), (3, texts[7]), (3, texts[7])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    got = shingle_join.near_copies(docs, width, percent, one_in).collect()
    assert sorted((repr(r[0]), r[1], r[2]) for r in got) == by_hand(rows, width, percent)


def test_linked_sizes_share_a_range_and_a_list():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        sizes = shingle_join.Sizes(percent)
        for a in range(sizes.starts[0], 700):
            assert set(sizes.ranges(a)) & set(sizes.ranges(sizes.largest(a)))
        for _ in range(300):
            n = int(rng.integers(sizes.starts[0], 500))
            one = rng.integers(0, 1 << 62, n).astype(np.uint64)
            swap = n * (100 - percent) // (100 + percent)
            two = np.concatenate([one[swap:], rng.integers(0, 1 << 62, swap).astype(np.uint64)])
            frequent = np.sort(one[: rng.integers(0, n)])
            keys = [shingle_join.list_keys(np.unique(s), frequent, sizes) for s in (one, two)]
            assert set(keys[0].tolist()) & set(keys[1].tolist())


def test_a_shared_passage_does_not_bring_texts_together():
    """Sets that share half of their shingles meet in lists, but their signatures part them; near copies stay together."""
    rng = np.random.default_rng(2)
    for percent in (80, 90):
        sizes = shingle_join.Sizes(percent)
        passage = rng.integers(0, 1 << 62, 200)
        texts = [np.unique(np.append(passage, rng.integers(0, 1 << 62, 200)).astype(np.uint64)) for _ in range(40)]
        swap = 400 * (100 - percent) // (100 + percent)
        copies = [np.unique(np.append(t[swap:], rng.integers(0, 1 << 62, swap).astype(np.uint64))) for t in texts]
        sets = [(len(s), shingle_join.signature(s, sizes.signature_bits(len(s)))) for s in texts + copies]
        expected = {(i, i + 40) for i in range(40)}
        assert {tuple(sorted(e)) for e in shingle_join.alike_in_block(sets, None, percent)} == expected
        assert set(shingle_join.alike_in_block(sets[:40], sets[40:], percent)) == expected


def test_few_index_lists_for_a_text():
    """A set is listed once for a position of each of its two ranges, not once more for its empty positions."""
    shingles = np.unique(np.random.default_rng(3).integers(0, 1 << 62, 500).astype(np.uint64))
    sizes = shingle_join.Sizes(80)
    assert len(shingle_join.list_keys(shingles, np.zeros(0, np.uint64), sizes)) <= sum(sizes.positions(k)[0] for k in sizes.ranges(500)) < 350


def test_no_rows(spark):
    assert shingle_join.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
