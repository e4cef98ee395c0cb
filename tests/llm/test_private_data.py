"""Private data in texts against plain patterns and made-up labels; all addresses, numbers and keys are invented."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerline.llm import private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for found in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", found.group())
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.group().split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                spans.append((found.start(), place, kind, found.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def random_texts(count):
    """Invented texts full of fragments of addresses and numbers."""
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@", ".", "..", "-", "x_1", "é", "漢", " ", " ", "+", "+1", "(", ")", "12", "255", "256", "0001", "4111 1111", "1111-1111",
             ".1.2", ".30", "7", "=", "\"", "\n", "%", "mail.com", "+49 30 12345678", "192.0.2.7", "key"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(count)]


def test_fixed_forms_match_plain_patterns():
    for text in [*random_texts(30_000), "", "a@b.c_x@d.e", "1.2.3.4.5.6.7.8", "5" * 3000 + "@", "x@" * 2000, "1." * 5000]:
        assert [f"{kind}:{start}:{end}" for kind, start, end in private_data.fixed_spans(text)] == expected(text), text[:100]


def test_trees_learn_from_every_marked_candidate(spark, monkeypatch):
    """Made-up candidates, more than a hundred thousand; each is either learnt from or sets the thresholds."""
    taken = []

    def saved(rows, *args):
        taken.append(rows.count())
        return rows

    monkeypatch.setattr(private_data, "saved", saved)
    monkeypatch.setattr(private_data, "TREES", 1)
    candidates = spark.range(120_000).select(
        F.col("id").alias("row"), F.lit(0).alias("start"), F.lit("secret").alias("kind"), (F.col("id") % 2).cast("double").alias("mark"),
        F.array((F.col("id") % 2).cast("double")).alias("features"))
    _, thresholds = private_data.fit_trees(candidates)
    assert taken == [120_000]
    assert thresholds["secret"] < 1


def key(rng, alphabet, size):
    return "".join(rng.choices(alphabet, k=size))


def test_trees_add_unmarked_secrets_and_leave_plain_texts_alone(spark):
    rng = random.Random(9)
    words = ["ordinary", "sentence", "uncharacteristically", "internationalisation", "misunderstandings", "with", "some", "words", "version: unknown"]
    rows, hidden, plain = [(-1, None), (-2, "")], {}, set()
    for k in range(900):
        before, after = " ".join(rng.choices(words, k=8)), " ".join(rng.choices(words, k=8))
        secret = key(rng, "0123456789abcdef", 40)
        if k % 3 == 0:
            middle = rng.choice([f'token = "{secret}"', f"password={secret[:18]}", "AKIA" + key(rng, "ABCDEFGHJKLMNPQRSTUVWXYZ234567", 16)])
        elif k % 30 == 1:
            middle = f'"{secret}"'
            hidden[k] = f"secret:{len(before) + 2}:{len(before) + 42}"
        else:
            middle = "and"
            plain.add(k)
        rows.append((k, f"{before} {middle} {after}"))
    rows += [(1000 + k, text) for k, text in enumerate(random_texts(300))]
    documents = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, row long, mark string").repartition(3)
    found = {r.doc_id: r for r in private_data.find_private_data(documents).collect()}
    for k, text in rows:
        base = expected(text)
        assert found[k].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert {*base} <= {*found[k].spans.split(",")} or not base
        assert (found[k].n_email, found[k].n_ip, found[k].n_card, found[k].n_phone) == tuple(
            sum(span.startswith(kind) for span in base) for kind in PATTERNS)
    assert not [text for k, text in rows if k in range(0, 900, 3) and not found[k].spans]
    assert sum(found[k].spans == span for k, span in hidden.items()) >= 0.9 * len(hidden)
    assert not any(found[k].spans for k in plain)
    assert private_data.find_private_data(documents.where(F.lit(False))).count() == 0
