"""Collocations against plain counting on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import collocations, phrase_trie

SCHEMA = "doc_id long, text string, lang string, n string, phrase string, cell string"


def expected(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts["und" if lang is None else lang].update(zip(*[words[i:] for i in range(k)], strict=False))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + s] for p, a in frequent.items() for s in range(2, len(p)) for i in range(len(p) - s + 1)
                  if 100 * a >= 80 * f[p[i:i + s]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, place, p.decode(), -a, left, right, total, -score)
                for place, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = ["the", "The", "a", "new", "york", "times", "é漢", "x1", "de", "en", "go", "\x00", "of"]
    rows = [(None, "en"), ("", "en"), (" \t \n..", "de"), ("one", None), ("new york times " * 300, "en")]
    for k in range(120):
        text = "".join(rng.choices(words, [9, 4, 5, 3, 3, 3, 2, 1, 2, 2, 1, 1, 4])[0] + rng.choice([" "] * 8 + ["  ", "\t", ". ", "\n", ","])
                       for _ in range(60))
        rows.append((text, ["en", "de", None, ""][k % 4]))
    return rows + rows[-3:]


def test_collocations_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 50)
    rows = made_up_rows()
    documents = spark.createDataFrame([(k, *row, "a", "b", "c") for k, row in enumerate(rows)], SCHEMA).repartition(3)
    found = [tuple(r) for r in collocations.collocations(documents, least=5, top=40).collect()]
    want = expected(rows, 5, 40)
    assert sorted(found) == want and len({row[0] for row in want}) == 4
    assert collocations.collocations(documents.where(F.lit(False))).count() == 0


def test_the_best_phrases_of_the_documents(spark, scratch):
    rows = made_up_rows()
    spark.createDataFrame([(k, *row, "a", "b", "c") for k, row in enumerate(rows)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(tuple(r) for r in collocations.document_collocations(spark, scratch).collect()) == expected(rows, 30, 2000)


def test_only_frequent_phrases_go_into_tries(spark):
    texts = spark.createDataFrame([("en", "a b c. x y" if row % 3 else "a b. y x") for row in range(9)], "lang string, text string").repartition(3)
    # Cells that are all frequent keep no phrase out.
    cells = [np.full(1 << (collocations.CELL_BITS - 3), 255, np.uint8)] * 3
    found = collocations._candidates(texts, 4, 5, cells)
    assert sorted(row.phrase for row in found.collect()) == ["a b", "a b c", "b c", "x y"]


def test_languages_share_tries_as_far_as_they_fit(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 10)
    sizes = {"de": 4, "en": 25, "fr": 5, "it": 6}
    candidates = spark.createDataFrame([(lang, str(k)) for lang, n in sizes.items() for k in range(n)], "lang string, phrase string")
    assert list(collocations._tries(candidates)) == [(["de", "fr"], 0, 1), (["en"], 0, 3), (["en"], 1, 3), (["en"], 2, 3), (["it"], 0, 1)]


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(5)
    text = (rng.zipf(1.4, 20_000) % 3000).astype(np.uint64) * np.uint64(11)
    pieces = np.arange(len(text)) // 9
    phrases = sorted({tuple(text[i:i + rng.integers(2, 5)].tolist()) for i in range(0, 19_000, 5)})
    trie = phrase_trie.build(np.array([w for p in phrases for w in p], np.uint64), np.cumsum([0, *map(len, phrases)]))
    number, want, words = {p: k for k, p in enumerate(phrases)}, Counter(), text.tolist()
    for i in range(len(words)):
        for k in (2, 3, 4):
            if i + k <= len(words) and pieces[i + k - 1] == pieces[i] and tuple(words[i:i + k]) in number:
                want[number[tuple(words[i:i + k])]] += 1
    assert Counter(np.concatenate(trie.matches(text, pieces, 4)).tolist()) == want
