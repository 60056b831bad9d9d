"""Alignment of the tokens that two tokenizers give the same text.

Both token lists of a text cover the same bytes.  Offsets where a token of each
list ends cut the text into groups, the smallest stretches that both tokenizers
see as whole tokens.  The cuts are found by divide and conquer: a common end near
the middle of an interval, located by bisection, splits it, and both halves follow
in the same way.  An interval without such an end is a group.

The last tokens of a group's two sides are linked: they end together, so one of
them ends with the other's text.  A token has only as many such partners as it has
endings, which bounds the number of different links by the size of the two
vocabularies, whatever the number of documents.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text of a chunk of documents that is aligned at once.
CHUNK_CHARS = 1 << 19

# Longer texts are encoded in parts, as an encoder takes up a thousand times their size.
PART_CHARS = 1 << 13
SINGLE_SPACE = re.compile("[^ ▁] (?=[^ ▁])")

# How the byte-level tokenizer of the rank files splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parts_of(text: str) -> list[str]:
    """``text`` cut at single spaces, which are left out, into parts of little more than PART_CHARS where it has such spaces."""
    parts, start = [], 0
    while cut := SINGLE_SPACE.search(text, start + PART_CHARS):
        parts.append(text[start:cut.end() - 1])
        start = cut.end()
    return [*parts, text[start:]]


class ByteTokens:
    """Token ids and bytes of a byte-level tokenizer in a rank file (``.tiktoken``)."""

    def __init__(self, file: str):
        import tiktoken

        with open(file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """Token ids and bytes of a sentencepiece model, which puts a space before the text itself."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=file)
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in zip(ids, self.model.id_to_piece(list(ids)), strict=True)]

        # No piece runs from another character into a space, so a text can be cut there.
        self.cuttable = not any(re.search("[^▁]▁", piece) for piece in self.model.id_to_piece(list(ids)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self.cuttable or max(map(len, texts), default=0) <= PART_CHARS:
            return self.model.encode(texts, num_threads=1)
        return [[i for part in self.model.encode(parts_of(text), num_threads=1) for i in part] for text in texts]


@lru_cache(maxsize=4)
def tokens_of(file: str) -> ByteTokens | PieceTokens:
    """The tokenizer in ``file``, loaded once by each Python worker."""
    return ByteTokens(file) if file.endswith(".tiktoken") else PieceTokens(file)


def _next_common(a: np.ndarray, b: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the first value at or after a[at] that both hold."""
    at = at.copy()
    other = np.searchsorted(b, a[at])
    apart = np.flatnonzero(b[other] != a[at])
    while len(apart):
        at[apart] = np.searchsorted(a, b[other[apart]])
        apart = apart[a[at[apart]] != b[other[apart]]]
        other[apart] = np.searchsorted(b, a[at[apart]])
        apart = apart[a[at[apart]] != b[other[apart]]]
    return at, other


def _last_common(a: np.ndarray, b: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the last value at or before a[at] that both hold."""
    at = at.copy()
    other = np.searchsorted(b, a[at], "right") - 1
    apart = np.flatnonzero(b[other] != a[at])
    while len(apart):
        at[apart] = np.searchsorted(a, b[other[apart]], "right") - 1
        apart = apart[a[at[apart]] != b[other[apart]]]
        other[apart] = np.searchsorted(b, a[at[apart]], "right") - 1
        apart = apart[a[at[apart]] != b[other[apart]]]
    return at, other


def common_ends(a: np.ndarray, b: np.ndarray, known_a: np.ndarray, known_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all values that both hold, in order.

    Both ascend.  ``known_a`` and ``known_b`` are the places of common values known
    beforehand, the first and last included; the intervals between them are halved
    side by side.
    """
    found = [(known_a, known_b)]
    low_a, high_a, low_b, high_b = known_a[:-1], known_a[1:], known_b[:-1], known_b[1:]
    while True:
        inside = (high_a - low_a > 1) & (high_b - low_b > 1)
        low_a, high_a, low_b, high_b = low_a[inside], high_a[inside], low_b[inside], high_b[inside]
        if not len(low_a):
            break
        middle = (low_a + high_a) // 2
        cut_a, cut_b = _next_common(a, b, middle)
        cutless = np.flatnonzero(cut_a == high_a)  # from the middle on
        before_a, before_b = _last_common(a, b, middle[cutless])
        cut_a[cutless], cut_b[cutless] = before_a, before_b
        split = cut_a > low_a
        found.append((cut_a[split], cut_b[split]))
        after = split.copy()
        after[cutless] = False
        # The left and the right half of each interval, which keeps them in order.
        low_a, high_a, low_b, high_b, go = (np.stack(pair, 1).ravel() for pair in (
            (low_a, cut_a), (cut_a, high_a), (low_b, cut_b), (cut_b, high_b), (split, after)))
        low_a, high_a, low_b, high_b = low_a[go], high_a[go], low_b[go], high_b[go]
    places_a, places_b = (np.sort(np.concatenate(side)) for side in zip(*found, strict=True))
    return places_a, places_b


def _align(texts: list[str], first, second) -> tuple[np.ndarray, ...]:
    """Ids of both tokenizers, tokens of each side per group, and tokens and groups per text."""
    ids, ends, sizes = [], [], []
    wanted = [b" " + t.encode() for t in texts]
    encoded = [first.encode(texts), second.encode(texts)]
    whole = [bool(text) and all(b"".join(map(side.bytes.__getitem__, ids)) == want for side, ids in zip((first, second), both, strict=True))
             for text, want, *both in zip(texts, wanted, *encoded, strict=True)]
    for side, lists in zip((first, second), encoded, strict=True):
        lists = [some if good else [] for some, good in zip(lists, whole, strict=True)]
        sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        flat = np.fromiter((i for some in lists for i in some), np.int32, sizes[-1].sum())
        ids.append(flat)
        lengths = _lengths(side)[flat]
        ends.append(np.concatenate([[0], np.cumsum(lengths)]))
    borders = [np.unique(np.concatenate([[0], np.cumsum(s)])) for s in sizes]
    cuts = common_ends(*ends, *borders)
    groups = np.diff(np.searchsorted(cuts[0], np.concatenate([[0], np.cumsum(sizes[0])])))
    return *ids, np.diff(cuts[0]).astype(np.int32), np.diff(cuts[1]).astype(np.int32), *sizes, groups


def _lengths(side) -> np.ndarray:
    if not hasattr(side, "lengths"):
        side.lengths = np.array([len(t) for t in side.bytes], np.int64)
    return side.lengths


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


def _chunks(texts: list[str], at_most: int) -> Iterator[tuple[int, int]]:
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= at_most:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


ALIGNED = ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"]


def _aligned(batches: Iterator[pa.RecordBatch], first: str, second: str) -> Iterator[pa.RecordBatch]:
    sides = tokens_of(first), tokens_of(second)
    for batch in batches:
        for at in range(0, len(batch), 512):
            some = batch.slice(at, 512)
            texts = [t or "" for t in some["text"].to_pylist()]
            for start, end in _chunks(texts, CHUNK_CHARS):
                a, b, in_a, in_b, of_a, of_b, groups = _align(texts[start:end], *sides)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"].slice(start, end - start), _lists(a, of_a), _lists(b, of_b),
                     _lists(in_a, groups), _lists(in_b, groups)], ALIGNED)


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Tokens of both tokenizers for every row of ``docs`` (doc_id, text), and their groups.

    ``first`` is a rank file (``.tiktoken``), ``second`` a sentencepiece model; either
    kind may take either place.  Returns doc_id; a_ids and b_ids, the tokens in order;
    a_sizes and b_sizes, how many of them each group holds.  A null or empty text has no
    tokens, and neither has one that a tokenizer changes, as its tokens cover other
    bytes.  Repeated rows are aligned each; other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _aligned(batches, first, second), f"doc_id {kind}, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>")


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and how many each row has."""
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The links of all rows as (a << 32) + b."""
    a, b = (_flat(batch[ids])[0][np.cumsum(_flat(batch[sizes])[0]) - 1].astype(np.int64)
            for ids, sizes in (("a_ids", "a_sizes"), ("b_ids", "b_sizes")))
    return (a << 32) + b


def _digits(ids: np.ndarray) -> np.ndarray:
    """Decimal digits of every id from 0 to the largest, followed by a zero byte and filled up with them."""
    top = int(ids.max(initial=0)) + 1
    return np.arange(top).astype(f"S{len(str(top)) + 1}").view(np.uint8).reshape(top, -1)


def group_texts(batch: pa.RecordBatch) -> list[bytes]:
    """The groups of every row as text: ``a1,a2|b1;a3|b2,b3``."""
    (a, _), (b, _), (in_a, groups), (in_b, _) = (_flat(batch[c]) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    end_a, end_b = np.cumsum(in_a), np.cumsum(in_b)
    # A token comes after those of earlier groups on both sides, a second one also after its group's first side.
    place_a = np.arange(len(a)) + np.repeat(end_b - in_b, in_a)
    place_b = np.arange(len(b)) + np.repeat(end_a, in_b)
    ids = np.empty(len(a) + len(b), np.int32)
    ids[place_a], ids[place_b] = a, b
    digits = _digits(ids)
    marks = np.full(len(ids), ord(","), np.uint8)
    marks[place_a[end_a - 1]], marks[place_b[end_b - 1]] = ord("|"), ord(";")
    rows = digits[ids]
    size = (rows != 0).sum(1)
    rows[np.arange(len(ids)), size] = marks
    text = rows[rows != 0].tobytes()
    tokens = np.concatenate([[0], end_a + end_b])[np.concatenate([[0], np.cumsum(groups)])]
    border = np.concatenate([[0], np.cumsum(size + 1)])[tokens].tolist()
    return [text[start:end - 1] if end > start else b"" for start, end in zip(border, border[1:], strict=False)]


def linked(docs: DataFrame, first: str, second: str) -> DataFrame:
    """What :func:`align` finds, in short: doc_id, n_a, n_b (tokens), ``links`` and groups_sha256 for every row of ``docs``.

    ``links`` holds one number per group, the a id times 2**32 plus the b id;
    groups_sha256 is the digest of the groups as text (empty without tokens).
    """
    columns = ["doc_id", "n_a", "n_b", "links", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _aligned(batches, first, second):
            n_a, n_b, groups = (_flat(batch[c])[1] for c in ("a_ids", "b_ids", "a_sizes"))
            offsets = pa.array(np.concatenate([[0], np.cumsum(groups)]).astype(np.int32))
            digests = [hashlib.sha256(t).hexdigest() if t else "" for t in group_texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_a.astype(np.int64)), pa.array(n_b.astype(np.int64)),
                 pa.ListArray.from_arrays(offsets, pa.array(_links(batch))), pa.array(digests, pa.string())], columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_a bigint, n_b bigint, links array<bigint>, groups_sha256 string")


def link_counts(rows: DataFrame) -> DataFrame:
    """How often tokens are linked in all ``rows`` (links) together: link, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new, n = np.unique(_flat(batch["links"])[0], return_counts=True)
            merged, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            sums = np.zeros(len(merged), np.int64)
            np.add.at(sums, place, np.concatenate([counts, n]))
            keys, counts = merged, sums
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["link", "n"])

    return rows.select("links").mapInArrow(run, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))


def link_report(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """How usual the links of every row of ``rows`` (from :func:`linked`) are.

    ``counts`` comes from :func:`link_counts`.  Returns doc_id, n_a, n_b, n_groups,
    n_links, n_best (links that their b token has most often anywhere, ties included),
    count_sum (how often a row's links occur anywhere, added up) and groups_sha256.
    """
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    # One row per different link; see above for why their number is bounded.
    pairs = counts.toPandas().sort_values("link")
    keys, totals = pairs["link"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64)
    best = (pairs["n"] == pairs.groupby(pairs["link"] & 0xFFFFFFFF)["n"].transform("max")).to_numpy(bool)
    known = rows.sparkSession.sparkContext.broadcast((keys, totals, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, totals, best = known.value
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                links, per_row = _flat(some["links"])
                place = np.searchsorted(keys, links)
                border = np.concatenate([[0], np.cumsum(per_row)])
                n_best, count_sum = (np.diff(np.concatenate([[0], np.cumsum(values[place])])[border]) for values in (best, totals))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["n_a"], some["n_b"], *(pa.array(v.astype(np.int64)) for v in (per_row, per_row, n_best, count_sum)),
                     some["groups_sha256"]], columns)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in columns[1:-1]) + ", groups_sha256 string")
