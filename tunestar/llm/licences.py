"""License scan with a positional index of each template's rare words.

Every licence template is posted in the index under its rarest words, with
their positions.  A file looks up its words; each hit says where in the file
the template would have to begin.  Where most of a template's rare words agree
on one beginning and the template's key phrase stands in the file, the file
carries that licence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import free_name

# Headings and the names that follow "SPDX-License-Identifier:".  They are short,
# so all their words must stand in a row.
HEADINGS = (
    ("mit", "mit license"), ("isc", "isc license"), ("apache-2.0", "apache license version 2 0"),
    ("bsd", "bsd 2 clause license"), ("bsd", "bsd 3 clause license"), ("mpl-2.0", "mozilla public license version 2 0"),
    ("gpl-2.0", "gnu general public license version 2"), ("gpl-3.0", "gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license"), ("agpl", "gnu affero general public license"),
    ("epl", "eclipse public license"), ("cc0-1.0", "cc0 1 0 universal"), ("unlicense", "the unlicense"),
)
SPDX = (
    ("mit", "mit"), ("isc", "isc"), ("apache-2.0", "apache 2 0"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"),
    ("mpl-2.0", "mpl 2 0"), ("gpl-2.0", "gpl 2 0"), ("gpl-3.0", "gpl 3 0"), ("lgpl", "lgpl 2 1"), ("lgpl", "lgpl 3 0"),
    ("agpl", "agpl 3 0"), ("epl", "epl 1 0"), ("epl", "epl 2 0"), ("cc0-1.0", "cc0 1 0"), ("unlicense", "unlicense"),
    ("zlib", "zlib"), ("cc-by", "cc by 4 0"), ("cc-by-sa", "cc by sa 4 0"),
)

# Public notices that name or grant a licence: label, mandatory key phrase, words of the notice.
TEMPLATES = (
    ("apache-2.0", "apache license", "licensed under the apache license version 2 0"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("gpl-3.0", "general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "general public license", "under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("isc", "with or without fee is hereby granted provided", "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("cc0-1.0", "copyright and related or neighboring rights", "has waived all copyright and related or neighboring rights to"),
    ("epl", "eclipse public license", "the accompanying materials are made available under the terms of the eclipse public license"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("zlib", "in no event will the authors be held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    *((label, words, words) for label, words in HEADINGS),
    *((label, f"identifier {words}", f"spdx license identifier {words}") for label, words in SPDX),
)

# Phrases whose every occurrence is reported: words and label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Characters between words: ASCII other than digits and small letters, once capitals are lowered.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced(text: Column) -> Column:
    """The words of ``text`` in small letters with one space before, between and after them.

    Letters beyond ASCII become small too.  That neither splits nor joins words,
    and no template or phrase has such letters.
    """
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), SEPARATORS, " ")


def split_words(spaced: Column) -> Column:
    return F.array_remove(F.split(spaced, " "), "")


def word_weights(texts: DataFrame, templates=TEMPLATES) -> dict[str, float]:
    """Inverse document frequency of every template word, over all rows of ``texts`` (spaced).

    The result has one entry per word of the templates, whatever the corpus.
    """
    vocabulary = sorted({w for _, _, notice in templates for w in notice.split()})
    held = F.array_intersect(split_words(F.col("spaced")), F.array(*map(F.lit, vocabulary)))
    # The empty string stands for every row, to count them on the way.
    counted = texts.select(F.explode(F.concat(F.array(F.lit("")), held)).alias("word")).groupBy("word").count()
    rows_with = {r["word"]: r["count"] for r in counted.collect()}
    rows = rows_with.get("", 0)
    return {w: math.log((1 + rows) / (1 + rows_with.get(w, 0))) for w in vocabulary}


def rare_word_index(weights: dict[str, float], templates=TEMPLATES, per_template: int = 4) -> list[tuple[str, int, int]]:
    """Postings (word, template number, position) of each template's ``per_template`` rarest words."""
    postings = []
    for number, (_, _, notice) in enumerate(templates):
        placed = sorted(enumerate(notice.split()), key=lambda p: (-weights[p[1]], p[0]))
        postings += [(word, number, at) for at, word in placed[:per_template]]
    return postings


def _placed(words: Column, wanted: list[str]) -> Column:
    """(word, position) of every word of the file that is one of ``wanted``."""
    return F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: x["w"].isin(*wanted))


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Every position at which the words of ``phrase`` stand in a row."""
    parts = phrase.split()

    def stands(_, i: Column) -> Column:
        fits = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            fits = fits & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return fits

    return F.filter(F.transform(words, lambda w, i: F.when(stands(w, i), i)), lambda i: i.isNotNull())


def scan_licences(docs: DataFrame, templates=TEMPLATES, phrases=PHRASES, per_template: int = 4,
                  agree: int = 3) -> DataFrame:
    """Licences named in every row of ``docs`` (text).

    Keeps the columns of ``docs`` and adds ``licences``: a struct of n_words,
    ``places`` (label and first word of every phrase found), ``labels`` (all
    labels, sorted) and ``score`` (1 where a phrase stands, else the share of
    rare words that agree for the best template, else 0).  ``agree`` of a
    template's ``per_template`` rarest words must point to one beginning, or all
    words of a shorter template.
    Null and blank texts have no words and no labels.  Where ``docs`` has a column
    ``licences``, the new one ends in an underscore.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), spaced(F.col("text")).alias("spaced"))
    postings = rare_word_index(word_weights(row.select("spaced"), templates), templates, per_template)
    rare = sorted({word for word, _, _ in postings})

    row = row.withColumn("words", split_words(F.col("spaced")))
    words, none = F.col("words"), F.array().cast("array<int>")

    def places_of(phrase: str, label: str) -> Column:
        starts = F.when(F.col("spaced").contains(f" {phrase} "), _phrase_starts(words, phrase)).otherwise(none)
        return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.alias("first_word")))

    places = F.concat(*[places_of(phrase, label) for phrase, label in phrases])
    any_key = F.lit(False)
    for key in sorted({key for _, key, _ in templates}):
        any_key = any_key | F.col("spaced").contains(f" {key} ")
    hits = F.when(any_key, _placed(words, rare))
    row = row.select("doc", "spaced", F.size("words").cast("long").alias("n_words"), places.alias("places"), hits.alias("hits"))

    def begins(word: str, number: int, at: int) -> Column:
        """Where the hits of ``word`` would have template ``number`` begin."""
        return F.transform(F.filter("hits", lambda x: x["w"] == word),
                           lambda x: F.struct(F.lit(number).alias("template"), (x["i"] - at).alias("begin")))

    row = row.withColumn("begins", F.when(F.size("hits") > 0, F.sort_array(F.concat(*[begins(*p) for p in postings]))))

    def agreeing(count: int) -> Column:
        """Numbers of the templates for which ``count`` hits share a beginning."""
        fits = F.filter("begins", lambda x, i: F.coalesce(F.get("begins", i + (count - 1)) == x, F.lit(False)))
        return F.array_distinct(F.transform(fits, lambda x: x["template"]))

    sizes = [min(per_template, len(notice.split())) for _, _, notice in templates]
    row = row.withColumns({f"agree{n}": agreeing(n) for n in range(min([agree, *sizes]), per_template + 1)})
    named, scores = [], [F.when(F.size("places") > 0, 1.0).otherwise(0.0)]
    for number, (label, key, _) in enumerate(templates):
        verified = F.col("spaced").contains(f" {key} ")
        least = min(agree, sizes[number])
        for n in range(least, sizes[number] + 1):
            found = F.coalesce(F.array_contains(f"agree{n}", number), F.lit(False)) & verified
            scores.append(F.when(found, n / sizes[number]).otherwise(0.0))
            if n == least:
                named.append(F.when(found, F.lit(label)))
    labels = F.array_sort(F.array_distinct(F.concat(F.transform("places", lambda p: p["label"]), F.array_compact(F.array(*named)))))
    return row.select("doc.*", F.struct("n_words", "places", labels.alias("labels"), F.greatest(*scores).alias("score")).alias(free_name(docs, "licences")))
