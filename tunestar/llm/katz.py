"""Language-model scores from a Katz backoff bigram model.

Counts of word pairs are discounted by Good-Turing, and what that frees goes to
the words never seen after a word, in proportion to their own frequency.  The
backoff weight of each word makes the probabilities after it sum to exactly 1.

The model is stored in tables split by ranges of hashes: counts of words and
pairs, then the weights of words.  Documents travel in blocks.  A block asks
each range once for all its distinct words and pairs, in sorted and packed form,
and the answers come back in the order of the questions.  So a pair that a
block repeats, or that many blocks share, costs little and makes no hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import clustered, stored
from tunestar.llm.hashing import mixed, word_hashes

START, END = 1, 2  # stand for the borders of a text
DISCOUNTED = 5  # pairs seen more often than this keep their count
SMOOTHED = 0.5  # added to the count of each known word and of the unknown one
BLOCK = 2_000_000  # tokens after which a block of documents is full
RANGE = 2_000_000  # tokens for each range of hashes
WORDS, PAIRS = 0, 1


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte of their width, which suits small ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys, as differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, one place of each, and for every key which of them it is."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(first) - 1
    return ordered[first], order[first], which


def cuts(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The ranges of hashes, 2 to the power of ``bits`` in all, that hold any of the sorted ``keys``."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    at = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(at.tolist(), [*at[1:].tolist(), len(keys)], strict=True):
        yield int(part[a]), slice(a, b)


class Block:
    """Documents as numbers of their words, each text closed by its end."""

    def __init__(self, row: dict):
        self.words = np.frombuffer(row["words"], np.uint64)  # the borders, then the most frequent first
        self.tokens = unpacked(row["tokens"], np.uint32)
        self.lengths = unpacked(row["lengths"], np.int64)
        self.learned = unpacked(row["learned"], np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before = np.roll(self.tokens, 1)
        before[self.starts] = 0
        self.before = before
        self.pairs, place, self.pair = grouped(mixed(mixed(self.words)[before] ^ self.words[self.tokens]))
        self.pair_before, self.pair_word = before[place], self.tokens[place]

    @cached_property
    def order(self) -> np.ndarray:
        return np.argsort(self.words)

    def asked(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Words and pairs in order, and how often the texts to learn from hold each."""
        times = np.repeat(self.learned, self.lengths)
        yield WORDS, self.words[self.order], np.bincount(self.tokens, times, len(self.words)).astype(np.int64)[self.order]
        yield PAIRS, self.pairs, np.bincount(self.pair, times, len(self.pairs)).astype(np.int64)

    def by_word(self, answers: list[np.ndarray]) -> np.ndarray:
        """Answers about the words in order, put where the words are."""
        values = np.concatenate(answers)
        out = np.empty_like(values)
        out[self.order] = values
        return out

    def counts(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of words and of pairs, and the pairs that this block accounts for."""
        found = {WORDS: [], PAIRS: []}
        for a in sorted(answers, key=lambda a: a["part"]):
            found[a["kind"]].append(unpacked(a["counts"], np.int64))
        pairs = np.concatenate(found[PAIRS])
        return self.by_word(found[WORDS]) >> 1, pairs >> 1, (pairs & 1).astype(bool)


def in_blocks(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, learned) as blocks."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, learned, total = TaskContext.get().partitionId() << 33, [], [], [], 0
        id_type = None

        def block() -> pa.RecordBatch:
            words, _, which = grouped(np.concatenate(texts))
            seen = np.bincount(which)
            seen[words == END] = len(which) + 1
            order = np.argsort(-seen)
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(1, len(order) + 1)
            row = {"block": number, "n_tokens": total, "ids": ids, "words": np.append(np.uint64(START), words[order]).tobytes(),
                   "tokens": packed(rank[which]), "lengths": packed(np.array([len(t) for t in texts], np.int64)),
                   "learned": packed(np.array(learned, np.uint8))}
            return pa.RecordBatch.from_arrays(
                [pa.array([v], pa.list_(id_type)) if k == "ids" else pa.array([v]) for k, v in row.items()], list(row))

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text, learn in zip(batch["doc_id"], batch["text"], batch["learned"], strict=True):
                texts.append(np.append(word_hashes(text.as_py()), np.uint64(END)))
                ids.append(doc_id.as_py())
                learned.append(bool(learn.as_py()))
                total += len(texts[-1])
                if total >= BLOCK:
                    yield block()
                    number, ids, texts, learned, total = number + 1, [], [], [], 0
        if texts:
            yield block()

    return docs.select("doc_id", "text", "learned").mapInArrow(
        run, f"block bigint, n_tokens bigint, ids array<{kind}>, words binary, tokens binary, lengths binary, learned binary")


def over_blocks(blocks: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on each row of ``blocks`` (a dict), which gives columns of a record batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield pa.RecordBatch.from_pydict(work(batch.slice(i, 1).to_pylist()[0]))

    return blocks.mapInArrow(run, schema)


def count_keys(blocks: DataFrame, bits: int) -> DataFrame:
    """Counts of all words and pairs by range of hashes.

    A row without a block is part of the model: sorted keys with their counts,
    and how many keys have each count from 1 to 6.  The others answer a block:
    twice the count of each key it asked for, plus 1 in a single block of those
    that asked, which accounts for the key.
    """
    def ask(row: dict) -> dict:
        block = Block(row)
        rows = [(kind, part, row["block"], packed_keys(keys[at]), packed(times[at]))
                for kind, keys, times in block.asked() for part, at in cuts(keys, bits)]
        return dict(zip(("kind", "part", "block", "keys", "times"), map(list, zip(*rows, strict=True)), strict=True))

    def count(asked: pa.Table) -> pa.Table:
        lists = [unpacked_keys(k.as_py()) for k in asked["keys"]]
        keys, place, which = grouped(np.concatenate(lists))
        times = np.concatenate([unpacked(t.as_py(), np.int64) for t in asked["times"]])
        n = np.zeros(len(keys), np.int64)
        np.add.at(n, which, times)
        answer = n[which] * 2
        answer[place] += 1
        ends = np.cumsum([len(k) for k in lists])[:-1]
        known = n > 0
        rows = len(lists) + 1
        return pa.table({
            "kind": pa.array([asked["kind"][0].as_py()] * rows, pa.int64()), "part": pa.array([asked["part"][0].as_py()] * rows, pa.int64()),
            "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()),
            "keys": pa.array([None] * len(lists) + [packed_keys(keys[known])], pa.binary()),
            "counts": pa.array([*map(packed, np.split(answer, ends)), packed(n[known])], pa.binary()),
            "total": pa.array([None] * len(lists) + [int(n.sum())], pa.int64()),
            "known": pa.array([None] * len(lists) + [int(known.sum())], pa.int64()),
            "seen": pa.array([None] * len(lists) + [[int((n == r).sum()) for r in range(1, DISCOUNTED + 2)]], pa.list_(pa.int64())),
        })

    asked = over_blocks(blocks.drop("ids"), ask, "kind bigint, part bigint, block bigint, keys binary, times binary")
    return asked.groupBy("kind", "part").applyInArrow(
        count, "kind bigint, part bigint, block bigint, keys binary, counts binary, total bigint, known bigint, seen array<bigint>")


def discounts(seen: dict[int, int]) -> dict[int, float]:
    """Katz's Good-Turing discount for counts 1 to 5, given how many pairs have each count.

    Where the counts of counts are too uneven for a factor between 0 and 1, that
    count is reduced by a half instead.
    """
    k = DISCOUNTED
    found = {}
    for r in range(1, k + 1):
        factor = None
        if seen.get(r) and seen.get(r + 1) and seen.get(1):
            last = (k + 1) * seen.get(k + 1, 0) / seen[1]
            factor = ((r + 1) * seen[r + 1] / (r * seen[r]) - last) / (1 - last) if last < 1 else None
        found[r] = factor if factor and 0 < factor < 1 else 1 - 0.5 / r
    return found


@dataclass
class Totals:
    """What the model holds as a whole."""

    tokens: int
    known: int
    factors: list[float]  # of the counts 0 to 6; the last one stands for all above

    @property
    def whole(self) -> float:
        return self.tokens + SMOOTHED * (self.known + 1)

    def discounted(self, n: np.ndarray) -> np.ndarray:
        return n * np.array(self.factors)[np.minimum(n, DISCOUNTED + 1)]


def word_weights(blocks: DataFrame, totals: Totals, bits: int) -> DataFrame:
    """For every word: what discounting freed after it, and the own share of the words seen after it.

    Returns part, block, freed and own: answers for the words of each block.
    """
    def ask(row: dict) -> dict:
        block = Block(row)
        words, pairs, mine = block.counts(row["answers"])
        mine &= pairs > 0
        before, n = block.pair_before[mine], pairs[mine]
        freed = np.bincount(before, n - totals.discounted(n), len(words))[block.order]
        own = np.bincount(before, (words[block.pair_word[mine]] + SMOOTHED) / totals.whole, len(words))[block.order]
        keys = block.words[block.order]
        rows = [(part, row["block"], packed_keys(keys[at]), packed(freed[at]), packed(own[at])) for part, at in cuts(keys, bits)]
        return dict(zip(("part", "block", "keys", "freed", "own"), map(list, zip(*rows, strict=True)), strict=True))

    def add(asked: pa.Table) -> pa.Table:
        lists = [unpacked_keys(k.as_py()) for k in asked["keys"]]
        _, _, which = grouped(np.concatenate(lists))
        ends = np.cumsum([len(k) for k in lists])[:-1]
        out = {"part": asked["part"], "block": asked["block"]}
        for name in ("freed", "own"):
            total = np.bincount(which, np.concatenate([unpacked(v.as_py(), np.float64) for v in asked[name]]))
            out[name] = pa.array([packed(v) for v in np.split(total[which], ends)], pa.binary())
        return pa.table(out)

    asked = over_blocks(blocks.drop("ids"), ask, "part bigint, block bigint, keys binary, freed binary, own binary")
    return asked.groupBy("part").applyInArrow(add, "part bigint, block bigint, freed binary, own binary")


def block_scores(row: dict, totals: Totals) -> dict:
    """Scores of the documents of a block, given all answers to it."""
    block = Block(row)
    words, pairs, _ = block.counts(row["answers"])
    weights = sorted(row["weights"], key=lambda a: a["part"])
    freed, seen_own = (block.by_word([unpacked(a[name], np.float64) for a in weights]) for name in ("freed", "own"))
    own = np.log10((words + SMOOTHED) / totals.whole)
    after = words.copy()  # how often a word is followed by another or the end
    after[0] = words[block.words == END][0]
    # Something is left for unseen words even where every count is high.
    left = np.maximum(freed / np.maximum(after, 1), 1 / (after + 2))
    backoff = np.where(after > 0, np.log10(left / (1 - seen_own)), 0.0)
    scale = np.log10((1 - left) / np.where(after > 0, after - freed, 1))
    seen = pairs > 0
    best = np.where(seen, np.log10(np.where(seen, totals.discounted(pairs), 1)) + scale[block.pair_before],
                    backoff[block.pair_before] + own[block.pair_word])
    return {"doc_id": row["ids"], "n_tokens": block.lengths,
            "n_known": np.add.reduceat((words > 0)[block.tokens].astype(np.int64), block.starts),
            "word_score": np.add.reduceat(own[block.tokens], block.starts),
            "score": np.add.reduceat(best[block.pair], block.starts)}


def scores(docs: DataFrame) -> tuple[DataFrame, int]:
    """Scores of every row of ``docs`` (doc_id, text, learned) by a model of those where ``learned`` is true.

    Returns the rows and the number of tokens learned from.  A row has doc_id,
    n_tokens (words and one end), n_known (seen in training), word_score and
    score: the log10 probability of the text by single words and by the model.
    Null and blank texts consist of their end; repeated rows are scored each.
    """
    kind = docs.schema["doc_id"].dataType
    result = f"doc_id {kind.simpleString()}, n_tokens bigint, n_known bigint, word_score double, score double"
    blocks = clustered(in_blocks(docs), "block", "katz-blocks")
    size = blocks.agg(F.sum("n_tokens")).first()[0]
    if not size:
        return docs.sparkSession.createDataFrame([], result), 0
    bits = max(3, math.ceil(math.log2(size / RANGE)))

    counted = stored(count_keys(blocks, bits), "katz-counts")
    seen = [F.sum(F.when(F.col("kind") == PAIRS, F.col("seen")[r])) for r in range(DISCOUNTED + 1)]
    of_words = [F.sum(F.when(F.col("kind") == WORDS, F.col(c))) for c in ("total", "known")]
    tokens, known, *seen = counted.where("block IS NULL").agg(*of_words, *seen).first()
    factors = discounts(dict(enumerate(seen, 1)))
    totals = Totals(tokens, known, [1.0, *factors.values(), 1.0])

    answers = counted.where("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("kind", "part", "counts")).alias("answers"))
    met = blocks.join(answers, "block")
    weights = stored(word_weights(met, totals, bits), "katz-weights")
    weights = weights.groupBy("block").agg(F.collect_list(F.struct("part", "freed", "own")).alias("weights"))
    return over_blocks(met.join(weights, "block"), lambda row: block_scores(row, totals), result), tokens
