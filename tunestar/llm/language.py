"""The language of a text from its words, and from their letters where a word is unknown.

Every known word has a logarithmic frequency in each language.  A word that no
language knows falls back to its longest runs of letters that one does, from
``LONGEST`` characters down to one.  The language with the highest mean over all
words wins.

Words are counted over all texts to learn from, and runs of letters over the
different words.  What then enters the model is what makes up at least a certain
share of its language, so the model has at most ``entries`` words, and as many runs
of each length, however large the corpus is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import stored

LONGEST = 5
ENTRIES = 400_000
UNKNOWN = "und"

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")

COUNTED = 500_000  # different words or runs that a task adds up before it sends them on
REMEMBERED_CHARS = 50_000_000  # of white-space separated strings whose scores a Python worker keeps


def words_in(text: str) -> list[str]:
    """The words of ``text`` in small letters: letters with the marks that follow them."""
    small = text.lower()
    return [small] if small.isalpha() else WORD.findall(small)


def runs(word: str, length: int) -> list[str]:
    """All runs of ``length`` characters in ``word``; longer ones also see a space at either end."""
    letters = word if length == 1 else f" {word} "
    return [letters[i:i + length] for i in range(len(letters) - length + 1)]


def _sent(counts: dict[str, Counter]) -> pa.RecordBatch:
    rows = [(lang, entry, n) for lang, found in counts.items() for entry, n in found.items()]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)],
                                      ["lang", "entry", "n"])


def _added(df: DataFrame, count, finish=Counter) -> DataFrame:
    """Counts of ``count(counter, value, n)`` for every row (lang, value, n), summed over all tasks.

    ``finish`` turns what a task has counted into the entries to send on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, value, n in zip(*(batch[c].to_pylist() for c in ("lang", "value", "n")), strict=True):
                count(counts.setdefault(lang, Counter()), value, n)
                if len(counts[lang]) > COUNTED:
                    yield _sent({lang: finish(counts.pop(lang))})
        yield _sent({lang: finish(found) for lang, found in counts.items()})

    return df.mapInArrow(run, "lang string, entry string, n bigint").groupBy("lang", "entry").agg(F.sum("n").alias("n"))


def _count_strings(counter: Counter, text: str, _: int) -> None:
    counter.update(text.split())


def _words_of_strings(strings: Counter) -> Counter:
    words: Counter = Counter()
    for string, n in strings.items():
        for word in words_in(string):
            words[word] += n
    return words


def _count_runs(counter: Counter, word: str, n: int) -> None:
    for length in range(1, LONGEST + 1):
        for run in runs(word, length):
            counter[run] += n


class Languages(dict):
    """What has been learned: scores of words and of runs of letters in every language.

    As a dictionary, it remembers for strings without white space the row of
    ``sums`` that holds their words' scores, added up, and the number of words.
    """

    def __init__(self, names: list[str], words: dict[str, int], letters: dict[str, int], scores: np.ndarray):
        super().__init__()
        self.names, self.words, self.letters, self.scores = names, words, letters, scores
        self.sums, self.held = np.zeros((1024, len(names) + 1)), 0
        # Of the words in strings that are new: their entries, how many each word has, and the string's row.
        self.entries, self.lengths, self.rows = [], [], []

    def __reduce__(self):
        return Languages, (self.names, self.words, self.letters, self.scores)

    def entries_of(self, word: str) -> list[int]:
        """Rows of ``scores`` for ``word``: its own, or those of its longest runs of letters that are known."""
        if word in self.words:
            return [self.words[word]]
        known = self.letters
        for length in range(LONGEST, 0, -1):
            found = [known[run] for run in runs(word, length) if run in known]
            if found:
                return found
        return []

    def of_word(self, word: str) -> np.ndarray:
        """Logarithmic frequency of ``word`` in each language."""
        found = self.entries_of(word)
        return self.scores[found].sum(0) / len(found) if found else np.zeros(len(self.names))

    def __missing__(self, string: str) -> int:
        row, words = len(self), words_in(string)
        if row == len(self.sums):
            self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
        for word in words:
            found = self.entries_of(word)
            if found:
                self.entries += found
                self.lengths.append(len(found))
                self.rows.append(row)
        self.sums[row, -1] = len(words)
        self.held += len(string) + 100
        self[string] = row
        return row

    def _add_up(self) -> None:
        """Add the scores of all words in new strings to their rows of ``sums``, as :meth:`of_word` gives them."""
        if self.rows:
            lengths = np.array(self.lengths)
            means = np.add.reduceat(self.scores[self.entries], np.cumsum(lengths) - lengths, axis=0) / lengths[:, None]
            np.add.at(self.sums[:, :-1], self.rows, means)
            self.entries, self.lengths, self.rows = [], [], []

    def of(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and its share of the probability of all languages."""
        if self.held > REMEMBERED_CHARS:
            self.clear()
            self.sums, self.held = np.zeros((1024, len(self.names) + 1)), 0
        rows = np.fromiter(map(self.__getitem__, (text or "").split()), np.int64)
        self._add_up()
        *scores, words = self.sums[rows].sum(0)
        if not words or not scores:
            return UNKNOWN, 0.0
        best = int(np.argmax(scores))
        return self.names[best], float(1 / np.exp((np.array(scores) - scores[best]) * math.log(10)).sum())


def learn(docs: DataFrame, entries: int = ENTRIES) -> Languages:
    """Learn the languages of ``docs`` (lang, text); rows without a language or text add nothing.

    Repeated rows count each.  ``entries`` bounds the words of all languages
    together, and the runs of letters of each length.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.col("text").alias("value"), F.lit(1).cast("long").alias("n"))
    words = stored(_added(rows, _count_strings, _words_of_strings), "language-words")
    letters = stored(_added(words.withColumnRenamed("entry", "value"), _count_runs), "language-letters")
    sized = words.withColumn("length", F.lit(0)).unionByName(letters.withColumn("length", F.length("entry")))
    totals = {(r["lang"], r["length"]): r["total"] for r in sized.groupBy("lang", "length").agg(F.sum("n").alias("total")).collect()}
    names = sorted({lang for lang, _ in totals})
    if not names:
        return Languages([], {}, {}, np.empty((0, 0)))
    least = docs.sparkSession.createDataFrame(
        [(lang, length, math.ceil(total * len(names) / entries)) for (lang, length), total in totals.items()], "lang string, length int, least bigint")
    # No more than entries / languages of a language and length can reach their least number.
    usual = sized.join(F.broadcast(least), ["lang", "length"]).where("n >= least").drop("least").toPandas()
    missing = math.log10(len(names) / entries) - 1
    rows: tuple[dict, dict] = {}, {}
    for length, entry in usual[["length", "entry"]].itertuples(index=False):
        rows[length > 0].setdefault(entry, len(rows[0]) + len(rows[1]))
    scores = np.full((len(rows[0]) + len(rows[1]), len(names)), missing)
    for lang, length, entry, n in usual[["lang", "length", "entry", "n"]].itertuples(index=False):
        scores[rows[length > 0][entry], names.index(lang)] = math.log10(n / totals[lang, length])
    return Languages(names, *rows, scores)


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """``docs`` (doc_id, text) with their language: doc_id, lang and score (0 to 1).

    A null text or one without a letter is ``und`` with score 0, and so is every text
    if nothing has been learned.  Equal scores go to the language that sorts first.
    Other columns are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(languages)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.of(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                ["doc_id", "lang", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang string, score double")
