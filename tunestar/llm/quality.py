"""Quality rules with thresholds that adapt to each language and source.

Fixed cutoffs reject whole languages or formats.  Here every document gets a few
measures, mergeable quantile sketches describe how each measure is spread
within its (language, source) group, and a document is rejected when a measure
lies far outside the spread of its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import free_name, stored, words_of

SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5  # words that must recur together to count as repeated

# Measure -> least distances below and above the median that can reject a
# document, so that a group without any spread doesn't reject its first
# deviation.  Word length needs room for short texts: among ten words, a long
# number or address moves the mean by almost 5 characters, short words by 2.
# Prose has next to no symbols; text cut up by separators has one every two words.
MEASURES = {
    "word_length": (2.5, 5.0),
    "symbol_share": (0.2, 0.2),
    "dup_line_share": (0.5, 0.5),
    "repeat_share": (0.15, 0.15),
}


def window_hashes(hashes: Column) -> Column:
    """A hash for every window of five words; none where no window can recur."""
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    return F.when(F.size(hashes) <= WINDOW, F.array().cast("array<bigint>")).otherwise(windows)


def in_hash_order(windows: Column) -> Column:
    """Windows with their positions, equal ones side by side."""
    return F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def recurring_starts(placed: Column) -> Column:
    """Positions of the windows that occur twice or more, from the result of ``in_hash_order``."""
    def recurs(x: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get(placed, j)["h"] == x["h"], F.lit(False))
        return same(i - 1) | same(i + 1)

    return F.sort_array(F.transform(F.filter(placed, recurs), lambda x: x["i"]))


def words_covered(starts: Column) -> Column:
    """Words in the windows that begin at ``starts`` (ascending), each counted once."""
    gap = F.transform(starts, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW))))
    return F.aggregate(gap, F.lit(0), lambda a, b: a + b)


def measure(docs: DataFrame) -> DataFrame:
    """Add ``stats`` to ``docs`` (text) as last column: counts over the whole text.

    Where ``docs`` has a column of that name, the new one ends in an underscore.

    A struct of n_words, word_chars (code points in words), n_symbols, n_lines
    (lines with a word), n_dup_lines (those equal to an earlier line) and
    n_repeat_words.  All are 0 for a null or blank text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # One step per column: later steps use an array several times, and must
    # not compute it again each time.
    step = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text.alias("text"))
    step = step.select(
        "doc",
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        words_of(F.col("text")).alias("words"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
    )
    step = step.select("doc", "lines", "n_symbols", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    step = step.select("doc", "word_chars", "n_symbols", F.size("hashes").cast("long").alias("n_words"),
                       F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       window_hashes(F.col("hashes")).alias("windows"))
    recurring = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.withColumn("windows", F.when(recurring, in_hash_order(F.col("windows"))))
    step = step.withColumn("windows", F.when(F.col("windows").isNotNull(), recurring_starts(F.col("windows"))))
    repeated = F.when(F.col("windows").isNotNull(), words_covered(F.col("windows"))).otherwise(0).cast("long")
    return step.select("doc.*", F.struct("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                                         repeated.alias("n_repeat_words")).alias(free_name(docs, "stats")))


def base_failed(stats: Column, least_words: int = 10, most_repeated: int = 20) -> Column:
    """Too few words, or more than ``most_repeated`` percent of them in recurring windows."""
    return (stats["n_words"] < least_words) | (100 * stats["n_repeat_words"] > most_repeated * stats["n_words"])


def _values(stats: Column) -> dict[str, Column]:
    words = stats["n_words"]
    return {
        "word_length": F.when(words > 0, stats["word_chars"] / words),
        "symbol_share": F.when(words > 0, stats["n_symbols"] / words),
        "dup_line_share": F.when(words > 0, stats["n_dup_lines"] / stats["n_lines"]),
        "repeat_share": F.when(words > 0, stats["n_repeat_words"] / words),
    }


def group_limits(measured: DataFrame, spread: float = 6.0, language_rows: int = 200) -> DataFrame:
    """Upper and lower limit of each measure for every (lang, source) group.

    The limits lie ``spread`` times the distance from the median to the lower
    and upper quartile away from the median.  Poor documents don't move them
    far while they are less than a quarter of the group; farther quantiles would
    be poor documents themselves.  The fewer documents a group has, the less they say
    about its spread: its limits are blended with those of its language, which weigh as
    much as ``language_rows`` documents and come from the merged sketches of its groups.
    """
    stats = F.col(measured.columns[-1])
    values = measured.where(~base_failed(stats)).select("lang", "source", *[v.alias(m) for m, v in _values(stats).items()])
    sketches = stored(
        values.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]),
        "quality-sketches",
    )
    languages = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def limits(df: DataFrame, *keys) -> DataFrame:
        found = []
        for m, (below, above) in MEASURES.items():
            low, middle, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.5, 0.75))
            found += [(middle - F.greatest(F.lit(below), spread * (middle - low))).alias(f"{m}_low"),
                      (middle + F.greatest(F.lit(above), spread * (high - middle))).alias(f"{m}_high")]
        return df.select(*keys, F.struct(*found).alias("limits"))

    own = limits(sketches, "lang", "source", "n")
    wide = limits(languages, F.col("lang").alias("_lang")).withColumnRenamed("limits", "_limits")

    def blended(name: str):
        return (F.col("n") * F.col("limits")[name] + language_rows * F.col("_limits")[name]) / (F.col("n") + language_rows)

    both = own.join(wide, F.col("lang").eqNullSafe(F.col("_lang")))
    return stored(both.select("lang", "source", F.struct(*[
        F.struct(blended(f"{m}_low").alias("low"), blended(f"{m}_high").alias("high")).alias(m) for m in MEASURES]).alias("limits")), "quality-limits")


def judge(measured: DataFrame, spread: float = 6.0, language_rows: int = 200) -> DataFrame:
    """Add ``quality`` (struct of base_failed and kept) to the result of ``measure``, whose last column has the counts.

    It becomes the last column, and ends in an underscore where the name is taken.

    ``measured`` is read twice, so it should be a stored table.  Null languages
    and sources form groups of their own.  A document without words fails.
    """
    limits = group_limits(measured, spread, language_rows).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits"))
    row = measured.select(F.struct(*[F.col(f"`{c}`") for c in measured.columns]).alias("doc"))
    joined = row.join(limits, F.col("doc.lang").eqNullSafe(F.col("_lang")) & F.col("doc.source").eqNullSafe(F.col("_source")), "left")
    stats = F.col("doc")[measured.columns[-1]]
    failed = base_failed(stats)
    outside = F.lit(False)
    for m, value in _values(stats).items():
        outside = outside | F.coalesce(~value.between(F.col("_limits")[m]["low"], F.col("_limits")[m]["high"]), F.lit(False))
    return joined.select("doc.*", F.struct(failed.alias("base_failed"), (~failed & ~outside).alias("kept")).alias(free_name(measured, "quality")))
