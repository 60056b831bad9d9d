"""Concatenate and cut: documents become full training sequences without padding.

The tokens of all documents form one long stream that is cut every
``length`` tokens.  The first pass tokenizes and notes where each document
starts within its partition; the partitions' totals, summed in order, then give
every document its place in the stream.  The second pass cuts documents at the
borders of the sequences and records each piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.common import stored

# Text that is tokenized at once.
CHUNK_BYTES = 8 << 20

# Stems whose tokens a Python worker remembers, and how many of them, the first
# ones it met and so mostly common ones, outlive a full memory.
STEMS, COMMON = 1_200_000, 100_000
MARKS = ".,;:!?"


def _taken(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` that begin at ``first`` and hold ``size`` values, one after the other."""
    end = np.cumsum(size)
    return ids[np.repeat(first - end + size, size) + np.arange(end[-1] if len(end) else 0)]


def _followed(ids: np.ndarray, size: np.ndarray, by: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    """``ids``, in stretches of ``size``, with ``value`` after each stretch where ``by`` is true."""
    out = np.empty(len(ids) + np.count_nonzero(by), "<u4")
    before = np.cumsum(by) - by
    out[np.arange(len(ids)) + np.repeat(before, size)] = ids
    out[(np.cumsum(size) + before)[by]] = value
    return out


class WordTokens:
    """Tokens of texts, put together from those of their words.

    For a tokenizer that drops white space, a text's tokens are those of its
    white-space separated words in order, and most words have been seen before.
    If it also marks the end of a word, runs of letters can be encoded many at
    a time and told apart again, and a closing mark is a token of its own.
    What is left of a word without its mark and capitals is its stem.
    Texts are encoded whole by a tokenizer that keeps white space.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        # Stem number i has the ids from starts[i] to starts[i + 1].
        self.stems: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, "<u4"), np.zeros(1, np.int64)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = None
        if suffix:
            self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        marks = self.encoded(list(MARKS))
        self.marks = np.array([m[0] for m in marks]) if suffix and all(len(m) == 1 for m in marks) else None
        self.caseless = self.encoded(["A"]) == self.encoded(["a"])
        word, *others = self.encoded(["a", " a", "a ", "\ta\n", "a  a"])
        self.by_word = others == [word, word, word, word + word]

    def encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, stems: list[str]) -> None:
        parts, sizes, order, apart = [], [], [], [] if self.ends is not None else stems
        letters = []
        for stem in stems if self.ends is not None else ():
            (letters if stem.isalpha() else apart).append(stem)
        for at in range(0, len(letters), 1024):
            some = letters[at:at + 1024]
            ids = np.array(self.encoded(["\n".join(some)])[0], "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(some):
                parts.append(ids)
                sizes.append(np.diff(ends, prepend=0))
                order += some
            else:  # a letter that is split when made small
                apart += some
        for at in range(0, len(apart), 1024):
            found = self.encoded(apart[at:at + 1024])
            parts.append(np.array([i for ids in found for i in ids], "<u4"))
            sizes.append(np.array([len(ids) for ids in found], np.int64))
        order += apart
        self.stems.update(zip(order, range(len(self.stems), len(self.stems) + len(order)), strict=True))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes)))
        self.ids = np.concatenate([self.ids, *parts])

    def numbers(self, stems: list[str]) -> np.ndarray:
        """Numbers of different ``stems``; a full memory forgets all but the common ones first."""
        if len(self.stems) > STEMS:
            self.stems = dict(islice(self.stems.items(), COMMON))
            self.starts = self.starts[:COMMON + 1]
            self.ids = self.ids[:self.starts[-1]]
        found = list(map(self.stems.get, stems))
        if None in found:
            self.learn([stem for stem, number in zip(stems, found, strict=True) if number is None])
            found = list(map(self.stems.get, stems))
        return np.array(found, np.int64)

    def of(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and how many each text has."""
        if not self.by_word:
            found = self.encoded(texts.to_pylist())
            return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found], np.int64)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        different, marked, mark = words.dictionary, np.zeros(len(words.dictionary), bool), 0
        if self.marks is not None:
            body, last = pc.utf8_slice_codeunits(different, 0, -1), pc.utf8_slice_codeunits(different, -1)
            at = pc.index_in(last, pa.array(list(MARKS)))
            ends_so = pc.and_(pc.is_valid(at), pc.utf8_is_alpha(body))
            different = pc.if_else(ends_so, body, different)
            marked = ends_so.to_numpy(zero_copy_only=False)
            mark = self.marks[at.filter(ends_so).to_numpy()]
        if self.caseless:
            different = pc.if_else(pc.utf8_is_alpha(different), pc.ascii_lower(different), different)
        stems = different.dictionary_encode()
        number = self.numbers(stems.dictionary.to_pylist())[stems.indices.to_numpy()]
        first, size = self.starts[number], self.starts[number + 1] - self.starts[number]
        ids = _followed(_taken(self.ids, first, size), size, marked, mark)  # of the different words
        size = size + marked
        place = words.indices.to_numpy()
        ids, size = _taken(ids, (np.cumsum(size) - size)[place], size[place]), size[place]
        return ids, np.diff(np.append(0, np.cumsum(size))[split.offsets.to_numpy() - split.offsets[0].as_py()])


@lru_cache(maxsize=1)
def word_tokens(file: str) -> WordTokens:
    """One memory for all tasks of a Python worker."""
    return WordTokens(file)


def _chunks(texts: pa.StringArray) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about CHUNK_BYTES, or a single longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
    borders = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    return ((a, b) for a, b in zip(borders, borders[1:], strict=False) if b > a)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Tokens of every row of ``docs`` (doc_id, text) with their place in the row's partition.

    Returns part, before (tokens of earlier rows of the part), doc_id,
    doc_tokens and tokens (bytes).  ``end_id`` ends every document, so a null or
    empty text has one token.
    """
    kind = docs.schema["doc_id"].dataType
    file = os.path.abspath(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = word_tokens(file), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            for start, stop in _chunks(texts):
                found, sizes = words.of(pc.fill_null(texts.slice(start, stop - start), ""))
                ends = np.cumsum(sizes + 1)
                ids = _followed(found, sizes, np.ones(len(sizes), bool), end_id)
                tokens = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part, np.int32)), pa.array(before + ends - sizes - 1), batch["doc_id"].slice(start, stop - start),
                     pa.array(sizes + 1), tokens], ["part", "before", "doc_id", "doc_tokens", "tokens"])
                before += int(ends[-1])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"part int, before bigint, doc_id {kind.simpleString()}, doc_tokens bigint, tokens binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents in sequences of ``length`` tokens; only the last sequence may be shorter.

    One row per piece: doc_id, start (its document's tokens before it), length,
    doc_tokens, sequence_id, offset (in the sequence) and tokens (little-endian
    32-bit ids).  Null texts count as empty, repeated rows are packed each, and
    other columns are left out.
    """
    # Stored, as the places hold only for the partitions of this one run.
    rows = stored(tokenized(docs, tokenizer, end_id), "packing-tokens")
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum("doc_tokens").alias("total"))  # one row per partition
    offsets = stored(totals.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("offset")), "packing-offsets")
    at = F.col("at")
    placed = rows.join(offsets, "part").withColumn("at", F.col("offset") + F.col("before"))

    def piece(sequence):
        begin = F.greatest(sequence * length, at)
        size = F.least((sequence + 1) * length, at + F.col("doc_tokens")) - begin
        return F.struct(
            (begin - at).alias("start"), size.alias("length"), sequence.alias("sequence_id"),
            (begin - sequence * length).alias("offset"),
            F.substring("tokens", (4 * (begin - at) + 1).cast("int"), (4 * size).cast("int")).alias("tokens"))

    borders = F.sequence(F.floor(at / length), F.floor((at + F.col("doc_tokens") - 1) / length))
    return placed.select("doc_id", "doc_tokens", F.inline(F.transform(borders, piece)))
