"""Corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (
    decontamination,
    embedding_join,
    jaccard_join,
    katz,
    licenses,
    line_dedup,
    packing,
    quality,
    repeated_passages,
    sharding,
    tables,
)

SCHEMA = "doc_id long, text string, size string, node string, component string"


def word_text(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, long = word_text(1, 120), word_text(2, 30_000)
    words = base.split()
    return {
        0: base, 1: base, 2: " ".join(["changed", *words[1:]]), 3: " ".join([*words[:60], *word_text(3, 60).split()]),
        4: None, 5: "", 6: "  \n\t ", 7: "two words", 8: "Two WORDS", 9: long, 10: f"first line\n{base}\nfirst line\n  double  space",
        11: "a" * 500, 12: "é漢字 " * 40, 13: f"{word_text(4, 50)} {' '.join(words[10:40])} {word_text(5, 50)}",
        **{k: word_text(k, 40) for k in range(20, 40)}}


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "s", "n", "c") for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4)) or frozenset([tuple(words)] if words else [])


def test_near_duplicates_match_brute_force(documents, nothing, texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    name = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents).collect()}
    assert found == {k: (len(sets[k]), name[k]) for k in texts}
    assert found[2][1] == 0 and found[3][1] == 3
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_a_group_of_changed_copies_matches_brute_force(spark):
    """Copies of one made-up text with up to eight words changed: some link to each other, others to none."""
    rng, base = random.Random(8), word_text(50, 150).split()
    copies = {}
    for k in range(80):
        copy = list(base)
        for at in rng.sample(range(150), k * 7 % 9):
            copy[at] = f"changed{rng.randrange(3)}"
        copies[100 - k] = " ".join(copy)
    sets, name = {k: shingles(t) for k, t in copies.items()}, {k: k for k in copies}
    for a, b in ((a, b) for a in copies for b in copies if a < b):
        if name[a] != name[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((name[a], name[b]))
            name = {k: low if v == high else v for k, v in name.items()}
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(copies.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == name
    assert 1 < len(set(name.values())) < 60


def test_repeated_passages_match_brute_force(documents, nothing, texts):
    seen, want = set(), {}
    for k, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(raw[i:i + 100])
        want[k] = (len(raw), int(gone.sum()), hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).digest())
    found = repeated_passages.without_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).digest()) for r in found} == want
    assert repeated_passages.without_repeated_passages(nothing).count() == 0
    no_id = documents.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long"))
    assert repeated_passages.without_repeated_passages(no_id).first().n_removed == 0


def test_passages_around_a_frequent_string_are_spread_over_tasks(spark):
    """Phrases with one trigger: the passages to compare must not all meet in one task."""
    trigger = "x" * repeated_passages.TRIGGER
    rows = spark.createDataFrame([(k, word_text(k, 12)[:68] + trigger + word_text(k + 500, 12)[:68]) for k in range(100)], "doc long, text string")
    edges = rows.select("doc", F.lit(0).alias("first"), F.lit(68).alias("more"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        new = repeated_passages._new_passages(rows, edges, "bigint")
        sizes = [r["count"] for r in new.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(coalesce, before)
    assert sum(sizes) == 100 * 69 and max(sizes) < 0.3 * sum(sizes)


def test_changed_copies_are_compared_by_few_parts(spark):
    """Copies of one made-up text, each with one word changed: parts that differ only beside the change stay whole."""
    base = word_text(70, 400).split()
    copies = [(k, " ".join(base[:k * 9] + [f"changed{k}"] + base[k * 9 + 1:])) for k in range(40)]
    rows = spark.createDataFrame(copies, "doc long, text string")
    _, like = repeated_passages._judged(repeated_passages._parsed(rows, "bigint"), "phrases")
    _, close = repeated_passages._judged(repeated_passages._cut(rows, like, "bigint", repeated_passages.BLOCK), "blocks")
    starts = [sum(r.place % 128 + 1 for r in parts.collect()) for parts in (like, close)]
    assert 0 < starts[1] < 0.4 * starts[0]
    seen, want = set(), {}
    for k, text in copies:
        starts = [text[i:i + 100] for i in range(len(text) - 99)]
        want[k] = len({i + j for i, x in enumerate(starts) if x in seen for j in range(100)})
        seen.update(starts)
    found = repeated_passages.without_repeated_passages(rows, "doc").collect()
    assert {r.doc_id: r.n_removed for r in found} == want


def test_saved_tables_leave_no_shuffle_files(spark):
    local = Path(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()[0].getPath())
    before = set(local.rglob("shuffle_*"))
    table = tables.saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(50):
        if not (left := set(local.rglob("shuffle_*")) - before):
            break
        time.sleep(0.1)
    assert table.count() == 7 and not left


def test_repeated_lines_keep_the_first(documents, nothing):
    removed = {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line) for r in line_dedup.repeated_lines(documents).collect()}
    assert removed == {(1, 0): (0, 0), (2, 0): (0, 0), (8, 0): (7, 0), (10, 1): (0, 0), (10, 2): (10, 0)}
    cleaned = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents).collect()}
    assert cleaned[10] == "first line\n  double  space" and cleaned[4] is None and cleaned[1] == ""
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_contained_items(spark, documents, nothing, texts):
    items = spark.createDataFrame(
        [(1, " ".join(texts[0].split()[10:40])), (2, word_text(99, 20)), (3, "two words"), (4, None), (5, "")],
        "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(documents, items).collect()}
    assert found == {(k, 1) for k in (0, 1, 2, 3, 10, 13)} | {(7, 3), (8, 3)}
    assert decontamination.contained_items(documents, items, block_shingles=1).count() == len(found)
    assert decontamination.contained_items(documents, items.limit(0)).count() == 0
    assert decontamination.contained_items(nothing, items).count() == 0


def test_packed_tokens_are_the_tokenizer_s(documents, nothing, texts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    vocabulary = os.path.join(folder, "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(documents, vocabulary).collect()
    ids = {k: b"" for k in texts}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(ids[piece.doc_id]) == 4 * piece.start
        ids[piece.doc_id] += piece.ids
    for k, text in texts.items():
        assert np.frombuffer(ids[k], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    filled: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert all(n == packing.SEQUENCE_TOKENS for k, n in filled.items() if k < max(filled))
    assert packing.pack_documents(nothing, vocabulary).count() == 0


def test_shards_are_contiguous_and_balanced(spark, nothing):
    rows = spark.createDataFrame([(k // 3, k % 7 + 1) for k in range(900)], "id long, size long")
    dealt = sharding.balanced_shards(rows, rows["size"], ["id"], shards=4).toPandas()
    totals = dealt.groupby("shard")["size"].sum()
    assert len(totals) == 4 and totals.max() - totals.min() <= 14
    for _, shard in dealt.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert (dealt.groupby("shard")["id"].max().to_numpy()[:-1] <= dealt.groupby("shard")["id"].min().to_numpy()[1:]).all()
    assert sharding.balanced_shards(nothing, nothing["doc_id"], ["doc_id"]).count() == 0


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 64))
    near = [(k, (centres[k % 6] + rng.normal(size=64) * 0.12).tolist(), k % 2) for k in range(60)]
    odd = [(100, None, 1), (101, [0.0] * 64, 1), (102, near[0][1], None), (103, [float("nan")] * 64, 1), (104, [None] * 64, 0),
           (105, near[0][1], near[0][2]), (106, [], 1)]
    frame = spark.createDataFrame(near + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_join.linked_vectors(frame).collect()}
    usable = [*near, odd[5]]
    links = {k: 0 for k in found}
    for a, x, one in usable:
        for b, y, other in usable:
            x_, y_ = np.array(x), np.array(y)
            links[a] += a != b and one == other and x_ @ y_ / np.sqrt((x_ @ x_) * (y_ @ y_)) >= 0.98
    assert {k: r.n_links for k, r in found.items()} == links and sum(links.values()) > 50
    assert found[105].component_id == found[0].component_id == 0 and found[101].component_id == 101


def test_license_labels(spark, documents, nothing):
    files = spark.createDataFrame([
        (1, "x\nReleased under the MIT License, under the MIT license."), (2, "Apache License, Version 2.0"), (3, "CC BY-NC 4.0"),
        (4, "licensed under the GNU General Public License, version 3."), (5, None), (6, "the general public likes this version")],
        "id int, text string")
    found = {r.id: (r.n_words, r.phrase_starts, r.labels) for r in licenses.license_labels(files).collect()}
    assert found[1] == (10, [2, 6], ["mit"]) and found[2][2] == ["apache-2"] and found[3][2] == ["cc-by-nc"]
    assert found[4][2] == ["gpl-3"] and found[5] == (0, [], []) and found[6] == (6, [], [])
    header = ("you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
              "# the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    headers = {("General Public License", "2"): "gpl-2", ("General Public License", "3"): "gpl-3",
               ("Lesser General Public License", "2.1"): "lgpl", ("Affero General Public License", "3"): "agpl-3"}
    sources = spark.createDataFrame([(label, header.format(*names)) for names, label in headers.items()], "id string, text string")
    assert all(r.labels == [r.id] for r in licenses.license_labels(sources).collect())
    assert licenses.license_labels(documents).count() == documents.count() and licenses.license_labels(nothing).count() == 0


def test_discounts_are_below_the_counts():
    n = np.random.default_rng(3).poisson(0.4, 2500) + 1
    discounted = katz.good_turing(n, np.array([(n == r).sum() for r in range(1, katz.COUNTS_FITTED + 1)]))
    assert (discounted < n).all() and (discounted > 0).all()


@pytest.mark.parametrize("common_share", [katz.COMMON_SHARE, 0.02])
def test_chances_of_all_texts_sum_to_one(spark, monkeypatch, common_share):
    """From texts of up to two words follow the chances of all longer ones; "new" stands for every unknown word."""
    monkeypatch.setattr(katz, "COMMON_SHARE", common_share)
    rng, known = random.Random(3), "abcdefgh"
    learnt = [" ".join(rng.choices(known, range(1, 9), k=rng.randrange(12))) for _ in range(60)]
    asked = ["", *known, "new", *(f"{a} {b}" for a in [*known, "new"] for b in [*known, "new"])]
    frame = spark.createDataFrame([*((k, t) for k, t in enumerate(learnt, 1000)), *enumerate(asked)], "doc_id long, text string")
    scores = {r.doc_id: 10 ** r.score for r in katz.language_scores(frame, frame["doc_id"] >= 1000).collect()}
    chances = np.array([scores[k] for k in range(len(asked))])
    single, double = chances[1:10], chances[10:].reshape(9, 9)
    assert np.isclose(chances[0] + single @ np.linalg.solve(np.eye(9) - double / single[:, None], np.ones(9)), 1)


@pytest.mark.parametrize("common_share", [katz.COMMON_SHARE, 0.002, 0.5])
def test_scores_match_a_plain_model(documents, nothing, texts, monkeypatch, common_share):
    monkeypatch.setattr(katz, "COMMON_SHARE", common_share)
    scores = {r.doc_id: r for r in katz.language_scores(documents, documents["doc_id"] != 9).collect()}
    assert len(scores) == len(texts) and all(np.isfinite(r.score) and r.score < 0 for r in scores.values())
    assert scores[4].n_tokens == scores[5].n_tokens == 1
    learnt = {w for k, t in texts.items() if k != 9 for w in (t or "").lower().split()}
    assert scores[9].n_known == 1 + sum(w in learnt for w in texts[9].split())
    tokens = {k: ["<s>", *(t or "").lower().split(), "</s>"] for k, t in texts.items()}
    pairs = Counter(p for k, t in tokens.items() if k != 9 for p in pairwise(t))
    single, first = Counter(), Counter()
    for (before, after), n in pairs.items():
        single[after] += n
        first[before] += n
    size = sum(single.values()) + len(single) + 1
    seen = np.array([sum(n == r for n in pairs.values()) for r in range(1, katz.COUNTS_FITTED + 1)])
    paired = {p: katz.good_turing(np.array([n]), seen)[0] / first[p[0]] for p, n in pairs.items()}
    free, lower = dict.fromkeys(first, 1.0), dict.fromkeys(first, 1.0)
    for (before, after), chance in paired.items():
        free[before] -= chance
        lower[before] -= (single[after] + 1) / size
    for k, t in tokens.items():
        base = [(single[w] + 1) / size for w in t[1:]]
        full = [paired.get(p, free.get(p[0], 1.0) / lower.get(p[0], 1.0) * b) for p, b in zip(pairwise(t), base, strict=True)]
        assert np.isclose(scores[k].base_score, np.log10(base).sum()) and np.isclose(scores[k].score, np.log10(full).sum())
    assert katz.language_scores(nothing, nothing["doc_id"] > 0).count() == 0
    assert katz.language_scores(documents, documents["doc_id"] < 0).count() == len(texts)


def test_quality_separates_held_out_texts(spark, nothing):
    """Good rows are plain words, bad ones made-up shouting; even ids are labelled, odd ones only scored."""
    rows = [(k, word_text(k, 50) if k % 4 < 2 else word_text(k, 50).upper().replace(" ", "!! ")) for k in range(400)]
    documents = spark.createDataFrame([*rows, (1001, None), (1003, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 < 2)) for k in range(0, 400, 2)] + [(2000, None)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    scores = dict(documents.select("doc_id", model.score(documents["text"]).alias("score")).collect())
    assert all((scores[k] >= quality.KEEP_SCORE) == (k % 4 < 2) for k in range(1, 400, 2))
    assert 0 <= scores[1001] == scores[1003] <= 1
    assert quality.fit_quality(nothing, labels).chances.tolist() == [0.5]

