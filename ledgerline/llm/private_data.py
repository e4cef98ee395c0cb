"""Personal data and credentials in texts: wide candidates, boosted trees, calibrated thresholds.

Addresses, card and phone numbers of a fixed form are always reported.  Generators also propose everything that
looks remotely like private data: long mixed strings, assigned values, numbers and addresses of a broken form.  Boosted
trees judge these by their form and what stands around them.  They learn from the candidates whose nature is plain
(a card number passes its check digit, a value is assigned to ``password``, a long word has no digit) and are
applied to all.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

KINDS = ("email", "ip", "card", "phone", "secret")
TREES, DEPTH = 20, 4
#: The share of true findings that each kind's threshold must reach on candidates kept out of the learning.
PRECISION = 0.99
#: Steps of the score at which the thresholds are looked for.
SCORE_STEPS = 200

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRING = re.compile(r"[A-Za-z0-9_+/-]{16,}+")
_VALUE = re.compile(r"[=:] ?[\"']?([^\s\"']{6,200})")
_CLOUD_KEY = re.compile(r"AKIA[0-9A-Z]{16}")
_NAME = re.compile(r"([A-Za-z_]{1,30})[\"']?\s?[=:]\s?[\"']?$")
_SECRET_NAMES = re.compile(r"pass(?:word|wd|phrase)|pwd|token|secret|credential|(?:api|access|private)_?key", re.IGNORECASE)
_NOT_DIGITS = re.compile("[^0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that card numbers carry."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _addresses(text: str) -> Iterator[tuple[Span, bool]]:
    """Places around each ``@`` and whether they are a whole address."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if start < at:
            yield ("email", start, free), bool(domain)
        at = text.find("@", free)


def _numbers(text: str) -> Iterator[tuple[Span, bool]]:
    """Numbers written like network addresses, cards and phones, and whether they are valid."""
    for found in _FOUR_NUMBERS.finditer(text):
        yield ("ip", *found.span()), all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.group().split("."))
    for kind, pattern, least, most in (("card", _DIGIT_GROUPS, 12, 19), ("phone", _PLUS_NUMBER, 9, 15)):
        for found in pattern.finditer(text):
            digits = _NOT_DIGITS.sub("", found.group())
            if least <= len(digits) <= most:
                yield (kind, *found.span()), kind == "phone" or passes_luhn(digits)
            elif len(digits) > 6:
                yield (kind, *found.span()), False


def _secrets(text: str) -> Iterator[tuple[Span, float | None]]:
    """Long strings and assigned values; 1 or 0 where the form or the name before them is plain, else null."""
    seen = set()
    for pattern, group in ((_VALUE, 1), (_STRING, 0)):
        for found in pattern.finditer(text):
            start, end = found.span(group)
            if start in seen:
                continue
            seen.add(start)
            value = text[start:end]
            mixed = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
            name = _NAME.search(text[max(0, start - 40):start])
            if _CLOUD_KEY.fullmatch(value) or mixed and name and _SECRET_NAMES.search(name.group(1)):
                yield ("secret", start, end), 1.0
            else:
                yield ("secret", start, end), None if mixed else 0.0


def features(text: str, span: Span) -> list[float]:
    """The form of a span and of what stands around it."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 1]
    size = len(value)
    digits, upper = sum(map(str.isdigit, value)), sum(map(str.isupper, value))
    lower = sum(map(str.islower, value))
    counts = Counter(value)
    name = _NAME.search(before)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:], strict=False))
    number = _NOT_DIGITS.sub("", value) if digits <= 40 else ""
    return [
        float(KINDS.index(kind)), float(size), digits / size, upper / size, lower / size, (size - digits - upper - lower) / size,
        -sum(n / size * math.log2(n / size) for n in counts.values()), changes / size, len(counts) / size, float(value.count(".")),
        float(bool(name)), float(bool(name and _SECRET_NAMES.search(name.group(1)))), float(before[-1:] in ("'", '"')),
        float(not before[-1:] or before[-1:].isspace()), float(not after or not after.isalnum()), float(bool(number) and passes_luhn(number))]


def fixed_spans(text: str) -> list[Span]:
    """The spans of a fixed and valid form, by start and kind."""
    found = [span for source in (_addresses, _numbers) for span, valid in source(text) if valid]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def fit_trees(candidates: DataFrame, seed: int = 3) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees over candidates marked 1 or 0, and for each kind the score from which ``PRECISION`` of the findings are true.

    Every marked candidate takes part: three quarters in the learning, the others in setting the thresholds.
    Nothing can be learnt, and the result is none, unless there are both marks.
    """
    rows = saved(candidates.where(F.col("mark").isNotNull()).select(
        "kind", "mark", "features", (F.pmod(F.xxhash64("row", "start"), F.lit(4)) == 0).alias("calibrates")), "private-marks")
    learning = rows.where(~F.col("calibrates"))
    if learning.select("mark").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", labelCol="mark", maxIter=TREES, maxDepth=DEPTH, seed=seed).fit(
        learning.withColumn("vector", array_to_vector("features")))
    steps = (scored(rows.where("calibrates"), model).groupBy("kind", F.floor(F.col("score") * SCORE_STEPS).alias("step"))
             .agg(F.sum("mark").alias("true"), F.count("*").alias("all")).orderBy(F.desc("step")).collect())
    thresholds = {}
    for kind in KINDS:
        true, total, thresholds[kind] = 0.0, 0, 1.0
        for step in (step for step in steps if step["kind"] == kind):
            true, total = true + step["true"], total + step["all"]
            if true >= PRECISION * total:
                thresholds[kind] = max(step["step"] / SCORE_STEPS, 0.5)
    return model, thresholds


def scored(candidates: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """``candidates`` with the trees' ``score`` from 0 to 1."""
    return (model.transform(candidates.withColumn("vector", array_to_vector("features")))
            .withColumn("score", vector_to_array("probability")[1])
            .drop("vector", "rawPrediction", "probability", "prediction"))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2])))


def _without_overlaps(fixed: list[Span], added: list[dict]) -> list[Span]:
    """``fixed`` and those added spans, best score first, that touch none already chosen."""
    taken: list[tuple[int, int]] = []
    end = -1
    for _, start, stop in fixed:
        if start < end:
            taken[-1] = (taken[-1][0], end := max(end, stop))
        else:
            taken.append((start, end := stop))
    chosen = list(fixed)
    for span in sorted(added, key=lambda span: (-span["score"], span["start"] - span["end"], span["start"], span["kind"])):
        at = bisect_left(taken, (span["end"], -1))
        if not at or taken[at - 1][1] <= span["start"]:
            insort(taken, (span["start"], span["end"]))
            chosen.append((span["kind"], span["start"], span["end"]))
    return chosen


def find_private_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data and credentials in every whole text.

    One row per input row: the number of spans of each fixed form, the SHA-256 of their list, and ``spans``, the list
    of all spans found.  A list has ``kind:start:end`` in code points, end exclusive, by start and kind, with commas
    between.  Spans that the trees add touch no other span.  Null and empty texts have none; repeated rows are judged
    alike, each on its own.
    """
    id_type = documents.schema[doc_id].dataType.simpleString()
    counted = [f"n_{kind}" for kind in KINDS[:4]]
    candidate = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("mark", pa.float64()), ("features", pa.list_(pa.float64()))])
    fixed_type = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, others = [], []
            for value in batch.column("text").to_pylist():
                found: list[tuple[Span, float | None]] = []
                for source in (_addresses, _numbers):
                    found += [(span, float(valid)) for span, valid in source(value or "")]
                valid = sorted((span for span, mark in found if mark), key=lambda span: (span[1], KINDS.index(span[0])))
                found += _secrets(value or "")
                fixed.append([dict(zip(("kind", "start", "end"), span, strict=True)) for span in valid])
                others.append([{"kind": span[0], "start": span[1], "end": span[2], "mark": mark, "features": features(value, span)}
                               for span, mark in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(fixed, pa.list_(fixed_type)), pa.array(others, pa.list_(candidate))],
                ["doc_id", "fixed", "candidates"])

    span_type = "kind: string, start: bigint, end: bigint"
    rows = saved(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        propose, f"doc_id {id_type}, fixed array<struct<{span_type}>>, "
                 f"candidates array<struct<{span_type}, mark: double, features: array<double>>>"),
        "private-candidates", "zstd").withColumn("row", F.monotonically_increasing_id())
    candidates = rows.select("row", F.inline("candidates"))
    fitted = fit_trees(candidates)
    if fitted:
        model, thresholds = fitted
        least = F.create_map(*[F.lit(part) for item in thresholds.items() for part in item])[F.col("kind")]
        chosen = (scored(candidates, model).where(F.col("score") >= least).groupBy("row")
                  .agg(F.collect_list(F.struct("kind", "start", "end", "score")).alias("added")))
        rows = rows.select("row", "doc_id", "fixed").join(chosen, "row", "left")
    else:
        rows = rows.select("row", "doc_id", "fixed", F.expr(f"cast(null as array<struct<{span_type}, score: double>>)").alias("added"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed = [[(span["kind"], span["start"], span["end"]) for span in spans] for spans in batch.column("fixed").to_pylist()]
            added = batch.column("added").to_pylist()
            kinds = [Counter(kind for kind, _, _ in spans) for spans in fixed]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *[pa.array([count[kind] for count in kinds], pa.int64()) for kind in KINDS[:4]],
                pa.array([hashlib.sha256(_written(spans).encode()).hexdigest() for spans in fixed], pa.string()),
                pa.array([_written(_without_overlaps(*pair)) for pair in zip(fixed, [a or [] for a in added], strict=True)], pa.string())],
                ["doc_id", *counted, "base_sha256", "spans"])

    return rows.mapInArrow(write, f"doc_id {id_type}, {', '.join(f'{name} long' for name in counted)}, base_sha256 string, spans string")


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and credentials in all documents."""
    return find_private_data(spark.read.parquet(f"{root}/documents.parquet"))
