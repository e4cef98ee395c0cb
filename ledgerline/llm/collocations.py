"""Word collocations of each language: phrases whose words keep company more than their parts would suggest.

A phrase can only be frequent if all its parts are.  So words are counted first, and then the phrases of two, three
and more words that are made of frequent parts become candidates: their hashes are counted in a table of fixed size,
which can only count too much.  Of the candidates only those go on whose occurrences, added up over all tasks, reach
the least count.  They go into double-array tries, language by language.  Each trie holds a bounded number of them and
is broadcast in its turn; the tasks walk it from all places of the texts in its languages at once and count the phrases
they meet.  The sums of these counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import phrase_trie
from ledgerline.llm.tables import saved
from ledgerline.llm.text_arrays import LOWER, mix, run_hashes, runs, slices, text_bytes

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
#: A phrase inside a longer one that makes up this share of its occurrences, in percent, is not reported.
PART_OF_LONGER = 80
#: Scores are whole numbers of this many parts.
SCORE_PARTS = 2_000_000
UNKNOWN_LANGUAGE = "und"
#: Phrases of one trie; its arrays take about 50 MB then.
TRIE_PHRASES = 250_000
#: The table that hashed phrases are counted in has two to the power of this many cells.
CELL_BITS = 26
#: Bytes of text that a task turns into arrays at once.
SLICE = 2 << 20

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_GAPS = _BREAKS.copy()
_GAPS[list(b" \t")] = True


@dataclass
class PieceWords:
    """The words of some texts in order: where they stand in ``raw``, their symbols, and the piece each belongs to.

    A symbol is a 64-bit hash of the language and the word.
    """

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    pieces: np.ndarray
    owners: np.ndarray

    def phrases(self, places: np.ndarray, length: int) -> list[str]:
        """The phrases of ``length`` words at some places, joined by spaces."""
        text = self.raw.tobytes()
        spans = [list(zip(self.starts[places + k].tolist(), self.ends[places + k].tolist(), strict=True)) for k in range(length)]
        return [b" ".join([text[a:b] for a, b in phrase]).decode() for phrase in zip(*spans, strict=True)]


def piece_words(texts: pa.Array, languages: pa.Array) -> PieceWords:
    raw, offsets = text_bytes(texts)
    raw = LOWER[raw]
    starts, ends = runs(~_GAPS[raw], offsets)
    owners = np.searchsorted(offsets, starts, "right") - 1
    pieces = np.cumsum(_BREAKS[raw])[starts] + owners if len(raw) else owners
    tongues, tongue_offsets = text_bytes(languages)
    salt = run_hashes(np.append(tongues, np.uint8(0)), tongue_offsets[:-1], tongue_offsets[1:])
    symbols = mix(run_hashes(raw, starts, ends) + mix(~salt)[owners]) if len(raw) else np.empty(0, np.uint64)
    return PieceWords(raw, starts, ends, symbols, pieces, owners)


def _cells(found: PieceWords, length: int) -> np.ndarray:
    """The cell of the phrase of ``length`` words at each place that has one before the end of the texts."""
    count = max(len(found.symbols) - length + 1, 0)
    out = np.full(count, length, np.uint64)
    for k in range(length):
        out = mix(out + found.symbols[k: k + count])
    return (out >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _in_frequent_cells(cells: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    return (frequent[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def _possible(found: PieceWords, length: int, frequent: list[np.ndarray]) -> np.ndarray:
    """Places of phrases of ``length`` words all of whose parts stand in frequent cells."""
    good = np.ones(len(found.symbols), bool)
    for k in range(1, length + 1):
        if k > 1:
            good = good[:-1] & good[1:] & (found.pieces[: len(found.pieces) - k + 1] == found.pieces[k - 1:])
        if k <= len(frequent):
            places = np.flatnonzero(good)
            good[places] = _in_frequent_cells(_cells(found, k)[places], frequent[k - 1])
        if not len(good):
            break
    return np.flatnonzero(good)


def _frequent_cells(counts: DataFrame, least: int) -> np.ndarray:
    """One bit for each cell, set if its total is at least ``least``; at most 2^(CELL_BITS - 6) rows reach the driver."""
    table = (counts.groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.shiftright("cell", 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (CELL_BITS - 6), np.int64)
    bits[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return bits.view(np.uint8)


def _texts(documents: DataFrame, text: str, lang: str) -> DataFrame:
    return documents.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))


def _word_counts(texts: DataFrame) -> DataFrame:
    """Every word of every language with its number of occurrences and its cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                found = piece_words(part.column("text"), part.column("lang"))
                _, first, n = np.unique(found.symbols, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(pa.array(found.owners[first])), pa.array(found.phrases(first, 1), pa.string()),
                     pa.array(_cells(found, 1)[first]), pa.array(n)], ["lang", "phrase", "cell", "n"])

    return (texts.mapInArrow(count, "lang string, phrase string, cell long, n long")
            .groupBy("lang", "phrase", "cell").agg(F.sum("n").alias("n")))


def _cell_counts(texts: DataFrame, length: int, frequent: list[np.ndarray]) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                found = piece_words(part.column("text"), part.column("lang"))
                cells, n = np.unique(_cells(found, length)[_possible(found, length, frequent)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    return texts.mapInArrow(count, "cell long, n long")


def _candidates(texts: DataFrame, longest: int, least: int, frequent: list[np.ndarray]) -> DataFrame:
    """The phrases of two words or more that are met ``least`` times or more, once each.

    All places of a phrase stand in the same cells, so none of them is left out of the sum.
    """
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                found = piece_words(part.column("text"), part.column("lang"))
                for length in range(2, longest + 1):
                    places = _possible(found, length, frequent)
                    hashes = np.full(len(places), length, np.uint64)
                    for k in range(length):
                        hashes = mix(hashes + found.symbols[places + k])
                    _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                    places = places[first]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("lang").take(pa.array(found.owners[places])), pa.array(found.phrases(places, length), pa.string()),
                         pa.array(n)], ["lang", "phrase", "n"])

    return (texts.mapInArrow(propose, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "phrase"))


def _counted(texts: DataFrame, candidates: DataFrame, longest: int) -> DataFrame:
    """How often the phrases of one bounded set of candidates (``id``, ``lang``, ``phrase``) occur."""
    spark = texts.sparkSession
    table = candidates.toArrow().combine_chunks()
    if not table.num_rows:
        return spark.createDataFrame([], "id long, n long")
    found = piece_words(table.column("phrase"), table.column("lang"))
    bounds = np.searchsorted(found.owners, np.arange(table.num_rows + 1))
    shared = spark.sparkContext.broadcast((phrase_trie.build(found.symbols, bounds), table.column("id").to_numpy()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids = shared.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for part in slices(batch, size=SLICE):
                words = piece_words(part.column("text"), part.column("lang"))
                for met in trie.matches(words.symbols, words.pieces, longest):
                    total += np.bincount(met, minlength=len(ids))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(total[some])], ["id", "n"])

    counts = saved(texts.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")), "phrase-counts")
    shared.unpersist()
    return counts


def _tries(candidates: DataFrame) -> Iterator[tuple[list[str], int, int]]:
    """What each trie holds: its languages, and which of how many parts of their candidates; small languages share one."""
    together, held = [], 0
    for lang, n in candidates.groupBy("lang").agg(F.count("*").alias("n")).orderBy("n").collect():
        parts = -(-n // TRIE_PHRASES)
        if parts > 1:
            yield from (([lang], k, parts) for k in range(parts))
            continue
        if held + n > TRIE_PHRASES:
            yield together, 0, 1
            together, held = [], 0
        together.append(lang)
        held += n
    if together:
        yield together, 0, 1


def phrase_counts(documents: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                  least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Exact counts of the frequent words and phrases, and the number of all words, of each language.

    The first table has ``lang``, ``phrase`` (words joined by spaces), ``words`` and ``n`` for every phrase of up to
    ``longest`` words with ``least`` occurrences or more; the second has ``lang`` and ``total``.
    """
    texts = _texts(documents, text, lang)
    words = saved(_word_counts(texts), "words")
    frequent = [_frequent_cells(words.select("cell", "n"), least)]
    for length in range(2, longest):
        frequent.append(_frequent_cells(_cell_counts(texts, length, frequent), least))
    candidates = saved(_candidates(texts, longest, least, frequent), "phrases").withColumn("id", F.monotonically_increasing_id())
    candidates = saved(candidates, "candidates")
    counts = []
    for languages, part, parts in _tries(candidates):
        here = F.col("lang").isin(languages)
        held = candidates.where(here & (F.pmod(F.xxhash64("phrase"), F.lit(parts)) == part))
        counts.append(_counted(texts.where(here), held, longest))
    frequent_words = words.where(F.col("n") >= least).select("lang", "phrase", F.lit(1).alias("words"), "n")
    phrases = frequent_words
    for part in counts:
        phrases = phrases.unionByName(
            candidates.join(part.where(F.col("n") >= least), "id").select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n"))
    return saved(phrases, "frequent-phrases"), words.groupBy("lang").agg(F.sum("n").alias("total"))


def _parts(shortest: int, cuts: bool) -> Column:
    """The parts of a phrase: its two sides at each cut, or all shorter runs of ``shortest`` words or more inside it."""
    split = "split(phrase, ' ')"
    if cuts:
        return F.expr(f"""transform(sequence(1, words - 1), k -> named_struct(
            'k', k, 'first', array_join(slice({split}, 1, k), ' '), 'rest', array_join(slice({split}, k + 1, words - k), ' ')))""")
    return F.expr(f"""flatten(transform(sequence({shortest}, words - 1), size ->
        transform(sequence(1, words - size + 1), at -> array_join(slice({split}, at, size), ' '))))""")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                 least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends into pieces, and those at spaces and tabs into
    words.  A phrase of 2 to ``longest`` words that occurs ``a`` times, ``least`` at least, is cut in two where it
    holds together worst: the parts occur ``l`` and ``r`` times and ``score`` is the least value of
    2,000,000 a / (l + r), rounded down, and of the earliest cut among equal ones.  Phrases that mostly occur inside a
    longer one are left out.  ``n`` is the number of all words of the language.

    Null and empty texts have no words; a null language is ``und``; repeated rows count each time.  One text must fit
    a task about forty times over.
    """
    counts, totals = phrase_counts(documents, text, lang, longest, least)
    phrases = counts.where("words > 1")
    def side(name: str, size: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(size))
    a, both = F.col("a").cast("decimal(38,0)"), F.col("l") + F.col("r")
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), F.inline(_parts(2, cuts=True)))
            .join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.floor((a * SCORE_PARTS - F.pmod(a * SCORE_PARTS, both.cast("decimal(38,0)"))) / both).cast("long"))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = (phrases.where("words > 2").select("lang", "n", F.explode(F.array_distinct(_parts(2, cuts=False))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (cuts.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(38,0)") * 100 < a * PART_OF_LONGER)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of each language over all documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
