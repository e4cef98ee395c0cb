"""Token alignment against a plain comparison of every token pair, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import alignment


def expected(texts):
    """Rows by encoding whole texts with the tokenizers' own libraries and comparing all tokens with all others."""
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    rows, links = {}, {}
    for key, text in texts.items():
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        spelled = [[bytes(byte[c] for c in left.id_to_token(k)) for k in a],
                   [bytes([int(right.id_to_piece(k)[3:5], 16)]) if right.is_byte(k) else right.id_to_piece(k).replace("▁", " ").encode()
                    for k in b]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in spelled):
            rows[key], links[key] = (0, 0, 0, 0, ""), Counter()
            continue
        ends = [np.cumsum(list(map(len, side))).tolist() for side in spelled]
        starts = [[0, *side[:-1]] for side in ends]
        found = Counter((a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                        if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i])
        groups, last = [], 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            groups.append("|".join(",".join(str(ids[i]) for i in range(len(ids)) if last < ends[side][i] <= end)
                                   for side, ids in enumerate((a, b))))
            last = end
        rows[key] = len(a), len(b), len(groups), sum(found.values()), hashlib.sha256(";".join(groups).encode()).hexdigest()
        links[key] = found
    documents = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return {key: (*row[:4], sum(t for p, t in links[key].items() if documents[p] == most[p[0]]),
                  sum(t * documents[p] for p, t in links[key].items()), row[4]) for key, row in rows.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    parts = ["the", " ", " ", " ", "  ", "\n", "\t", "ing", "A", "é", "漢", "ﬁ", "1999", "<s>", "<|endoftext|>", "́", "\x00", "😀", "word", ",", " ", "　"]
    made_up = {k: "".join(rng.choices(parts, k=rng.randrange(1, 60))) for k in range(150)}
    return made_up | {200: None, 201: "", 202: " ", 203: "with ▁ mark", 204: "same text", 205: "same text", 206: "tokenization " * 400}


@pytest.mark.parametrize("shared_pairs", [4_000_000, 40])
def test_alignment_matches_comparing_all_tokens(spark, texts, shared_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, row string, pairs long").repartition(3)
    paths = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    found = alignment.align(documents, *paths, shared_pairs=shared_pairs).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(texts)
    assert alignment.align(documents.where(F.lit(False)), *paths).count() == 0


def test_search_steps_find_every_rank():
    rng = np.random.default_rng(2)
    ends = np.unique(rng.integers(1, 5000, 900))
    values = np.unique(np.append(rng.integers(1, ends[-1], 300), ends[-1]))
    assert (alignment.gallop(values, ends, np.zeros(len(values), np.int64)) == np.searchsorted(ends, values)).all()
