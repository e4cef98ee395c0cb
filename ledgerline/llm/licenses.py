"""License statements in whole texts, found through a positional index of rare template words.

The index is built from short public license notices.  A template's rarest words, those with the highest
inverse document frequency among the templates, are looked up in a text; each place votes for the start that
the word's position in the template implies.  Starts that several words agree on are compared word by word,
and a label is given when enough words agree and the template's key phrase stands in the text.

Everything is a column expression: texts are never shuffled, and only texts that hold one of the key phrases
are split into words at all.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from math import log
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that give a label wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, notice and the phrase that the notice must contain.
TEMPLATES = [
    ("agpl-3", "licensed under the gnu affero general public license version 3", "affero general public license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike license", "attribution sharealike"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software for any purpose"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    # The usual headers of source files under GNU licenses.
    ("agpl-3", "under the terms of the gnu affero general public license as published by the free software foundation either version 3",
     "affero general public license as published by the free software foundation either version 3"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2",
     "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3",
     "gnu general public license as published by the free software foundation either version 3"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
     "lesser general public license as published"),
]
RARE_WORDS = 3
MATCHED = 0.8


def rare_words(templates: list[tuple[str, str, str]]) -> list[list[tuple[str, int]]]:
    """The rarest words of each template with their positions in it."""
    frequency = Counter(word for _, notice, _ in templates for word in set(notice.split()))
    idf = {word: log(len(templates) / n) for word, n in frequency.items()}
    chosen = []
    for _, notice, _ in templates:
        words = notice.split()
        chosen.append([(w, words.index(w)) for w in sorted(set(words), key=lambda w: (-idf[w], words.index(w)))[:RARE_WORDS]])
    return chosen


def _holds(phrase: str) -> Column:
    return F.contains(F.col("plain"), F.lit(f" {phrase} "))


def _places(phrase: str) -> Column:
    """Starts, in words from 0, of a phrase; overlapping ones too."""
    words = phrase.split()
    found = F.filter(
        F.sequence(F.lit(1), F.size("words")),
        lambda i: reduce(and_, [F.get(F.col("words"), i - 1 + k) == w for k, w in enumerate(words)]))
    return F.when(_holds(phrase), F.transform(found, lambda i: i - 1)).otherwise(F.array().cast("array<int>"))


def _starts(rare: list[tuple[str, int]]) -> Column:
    """Where the template would start, once for every place of each of its rare words."""

    def shifted(word: str, at: int) -> Column:
        return F.transform(_places(word), lambda i: i - at)

    return F.flatten(F.array(*[shifted(word, at) for word, at in rare]))


def _agreement(notice: str, phrase: str, starts: str) -> Column:
    """The largest share of a template's words that stand at their places, 0 without its key phrase."""
    words = notice.split()
    agreed = F.filter(F.array_distinct(starts), lambda s: F.size(F.filter(starts, lambda x: x == s)) >= 2)
    share = F.transform(agreed, lambda s: reduce(
        lambda a, b: a + b,
        [F.when((s + k >= 0) & (F.get(F.col("words"), F.greatest(s + k, F.lit(0))) == w), 1).otherwise(0)
         for k, w in enumerate(words)]) / len(words))
    return F.when(_holds(phrase), F.coalesce(F.array_max(share), F.lit(0.0))).otherwise(0.0)


def license_labels(files: DataFrame, text: str = "text") -> DataFrame:
    """``files`` with the licenses that their whole texts state.

    Words are runs of a-z (A-Z is lower-cased), digits and characters outside ASCII.  Adds ``n_words``,
    ``phrase_starts`` (each place of a phrase of ``PHRASES``, in words from 0, ascending), ``base_labels``
    (labels of those phrases), ``labels`` (theirs and the templates'; both sorted arrays) and ``score`` (1 for
    a phrase, else the largest share of a template that was found).  Null and empty texts have no words and
    no labels.  Columns of those names are replaced.
    """
    rare = rare_words(TEMPLATES)
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    telling = sorted({phrase for _, _, phrase in TEMPLATES} | set(PHRASES))
    added = ["n_words", "phrase_starts", "base_labels", "labels", "score"]
    kept = [c for c in files.columns if c not in added]
    split = files.withColumn("plain", plain).withColumn(
        "words", F.when(reduce(or_, [_holds(phrase) for phrase in telling]), F.split(F.trim("plain"), " ")))
    found = split.withColumns(
        {f"starts_{k}": F.when(_holds(phrase), _starts(words))
         for k, ((_, _, phrase), words) in enumerate(zip(TEMPLATES, rare, strict=True))}
        | {"phrase_starts": F.array_sort(F.flatten(F.array(*[_places(phrase) for phrase in PHRASES])))})
    shares = found.withColumns({f"share_{k}": _agreement(notice, phrase, f"starts_{k}")
                                for k, (_, notice, phrase) in enumerate(TEMPLATES)})
    base = F.array(*[F.when(_holds(phrase), F.lit(label)) for phrase, label in PHRASES.items()])
    more = F.array(*[F.when(F.col(f"share_{k}") >= MATCHED, F.lit(label)) for k, (label, _, _) in enumerate(TEMPLATES)])
    return shares.withColumns({
        "n_words": (F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) - 1).cast("long"),
        "base_labels": F.array_sort(F.array_distinct(F.array_compact(base))),
        "labels": F.array_sort(F.array_distinct(F.array_compact(F.concat(base, more)))),
        "score": F.when(F.size("phrase_starts") > 0, 1.0).otherwise(F.greatest(*[f"share_{k}" for k in range(len(TEMPLATES))])),
    }).select(*kept, *added)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses stated in each document, with the places of the plain phrases."""
    found = license_labels(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").cast("long").alias("first_word"), F.array_max("phrase_starts").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
