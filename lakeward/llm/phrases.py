"""Phrases whose words occur together far more often than apart, per language.

Two passes over the texts find all counts that matter.  The first spreads hashes of all word
sequences over hash partitions and keeps one Misra-Gries summary each: with more counters than
the partition's occurrences divided by the threshold, no sequence that reaches the threshold
can be lost.  The hashes that survive form a bit table of fixed size.  The second pass counts
the sequences in the table by their words, so the counts are exact whatever the hashes let through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm import arrays
from lakeward.session import cut_lineage, lake_table

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
BREAKS = PIECE_ENDS | np.isin(np.arange(256), [*b" \t"])
#: Size of the bit table, as a power of two: 2**27 bits are 16 MB.
TABLE_BITS = 27
#: Hash partitions, as a power of two: few enough counters in each row that a batch of rows stays small.
PART_BITS = 12
HELD = 1 << 20
EXACT = "decimal(14,0)"
COUNTED = ["lang", "phrase", "words", "n"]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each key's value in order of appearance, where each value appears first, and how often."""
    codes = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
    first = np.full(codes.max(initial=-1) + 1, len(codes))
    np.minimum.at(first, codes, np.arange(len(codes)))
    return codes, first, np.bincount(codes, minlength=len(first))


def _sequences(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Distinct sequences of 1 to ``longest`` words of a batch with (text, lang), one length at a time.

    Yields the distinct words, each text position's word, the languages of the sequences'
    first places, those places, the counts, the hashes and the length.
    """
    data, offsets = arrays.text_bytes(batch.column("text"))
    starts, ends, first = arrays.word_spans(data, offsets, BREAKS)
    if not len(starts):
        return
    joined, at = arrays.gather(LOWER[data], starts, ends - starts)
    words = pc.dictionary_encode(arrays.binary_column(joined, at))
    word = words.indices.to_numpy().astype(np.int64)
    hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    langs = pc.dictionary_encode(pc.fill_null(batch.column("lang"), "und"))
    lang = np.repeat(langs.indices.to_numpy(), np.diff(first))
    lang_hashes = pd.util.hash_array(langs.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    # Words of one piece share a number: breaks and texts before a word each raise it.
    piece = np.cumsum(PIECE_ENDS[data])[starts] + np.repeat(np.arange(len(first) - 1), np.diff(first))
    codes, place, sequence_hashes = lang, None, lang_hashes
    for length in range(1, longest + 1):
        # ``codes`` numbers the sequence one word shorter that starts at each place.
        begin = np.arange(len(word) - length + 1)
        begin = begin[piece[begin] == piece[begin + length - 1]]
        if not len(begin):
            return
        numbers, first_use, counts = _distinct(codes[begin] * np.int64(len(words.dictionary)) + word[begin + length - 1])
        place = begin[first_use]
        sequence_hashes = arrays.mix(sequence_hashes[codes[place]] * np.uint64(arrays.BASE) + hashes[word[place + length - 1]])
        codes = np.zeros(len(word), np.int64)
        codes[begin] = numbers
        yield words.dictionary, word, langs.dictionary.take(pa.array(lang[place])), place, counts, sequence_hashes, length


def _added(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with the sums of their counts."""
    hashes, counts = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    cut = arrays.runs(hashes)
    return hashes[cut[:-1]], np.add.reduceat(counts, cut[:-1]) if len(hashes) else counts


def _summaries(longest: int, part_bits: int) -> Callable:
    """Counts of all sequences by hash partition: packed rows of counters, and a last row with all their occurrences.

    The partition and 32 further bits of each hash are kept.  Sequences that agree in these add
    up, which can let a rare one through but never loses a frequent one.
    """

    mass = np.zeros(1 << part_bits, np.int64)

    def packed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        h, n = _added(hashes, counts)
        part = (h >> np.uint64(32)).astype(np.int64)
        cut = arrays.runs(part)
        mass[part[cut[:-1]]] += np.add.reduceat(n, cut[:-1])
        return pa.RecordBatch.from_arrays([pa.array(part[cut[:-1]]), pa.nulls(len(cut) - 1, pa.int64()), arrays.binary_column(h.astype(np.uint32).view(np.uint8), cut * 4),
                                           arrays.binary_column(n.astype(np.uint32).view(np.uint8), cut * 4)], ["part", "mass", "hashes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, held = [], [], 0
        for batch in arrays.chunks(batches):
            for *_, n, h, _ in _sequences(batch, longest):
                hashes.append(h >> np.uint64(32 - part_bits))
                counts.append(n)
                held += len(h)
            if held > 2 * HELD:
                merged = _added(hashes, counts)
                if len(merged[0]) > HELD:
                    yield packed([merged[0]], [merged[1]])
                    merged = merged[0][:0], merged[1][:0]
                hashes, counts, held = [merged[0]], [merged[1]], len(merged[0])
        if held:
            yield packed(hashes, counts)
        none = pa.nulls(len(mass), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mass))), pa.array(mass), none, none], ["part", "mass", "hashes", "counts"])

    return run


class Summary:
    """A Misra-Gries summary of at most ``capacity`` counters over 32-bit hashes.

    Each counter is at most ``lost`` below its true count, and ``lost`` is at most the number of
    occurrences added divided by ``capacity + 1``.  Summaries merge by adding one to another;
    counts wait until there are as many as counters, so that merging costs little per count.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost, self.waiting = capacity, 0, 0
        self.hashes, self.counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.hashes.append(hashes)
        self.counts.append(counts)
        self.waiting += len(hashes)
        if self.waiting > self.capacity:
            self.merge()

    def merge(self) -> None:
        hashes, counts = _added(self.hashes, self.counts)
        if len(counts) > self.capacity:
            cut = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.lost += int(cut)
            hashes, counts = hashes[counts > cut], counts[counts > cut] - cut
        self.hashes, self.counts, self.waiting = [hashes], [counts], 0

    def reaching(self, threshold: int) -> np.ndarray:
        """Hashes that may have occurred ``threshold`` times; no other has."""
        self.merge()
        return self.hashes[0][self.counts[0] + self.lost >= threshold]


def _frequent(threshold: int, part_bits: int) -> Callable:
    """Each hash partition's slice of the bit table; its numbers of occurrences come before its counters."""
    width = TABLE_BITS - part_bits

    def slice_of(part: int, summary: Summary) -> pa.RecordBatch:
        bits = np.zeros(1 << width, np.uint8)
        bits[summary.reaching(threshold) >> np.uint32(32 - width)] = 1
        return pa.RecordBatch.from_pylist([{"part": part, "bits": np.packbits(bits).tobytes()}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, None
        for batch in batches:
            for at, mass, hashes, counts in zip(*(batch.column(c) for c in ("part", "mass", "hashes", "counts"))):
                if at != part:
                    if summary:
                        yield slice_of(part.as_py(), summary)
                    part, summary, total = at, Summary(0), 0
                if mass.is_valid:
                    total += mass.as_py()
                    summary.capacity = total // threshold + 1
                else:
                    summary.add(np.frombuffer(hashes.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32))
        if summary:
            yield slice_of(part.as_py(), summary)

    return run


def _counted(longest: int, table: np.ndarray) -> Callable:
    """Sequences whose hash is in the bit table, as text, with their counts per chunk; without a text, a language's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            for dictionary, word, lang, place, counts, hashes, length in _sequences(batch, longest):
                if length == 1:
                    words = pa.table([lang, counts], ["lang", "n"]).group_by("lang").aggregate([("n", "sum")]).combine_chunks().to_batches()[0]
                    yield pa.RecordBatch.from_arrays([words.column("lang"), pa.nulls(len(words), pa.string()), pa.array(np.zeros(len(words), np.int32)), words.column("n_sum")], COUNTED)
                at = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                kept = np.flatnonzero(table[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1)
                parts = [dictionary.take(pa.array(word[place[kept] + i])) for i in range(length)]
                text = pc.binary_join_element_wise(*parts, b" ").cast(pa.string())
                yield pa.RecordBatch.from_arrays([lang.take(pa.array(kept)), text, pa.array(np.full(len(kept), length, np.int32)), pa.array(counts[kept])], COUNTED)

    return run


def frequent_sequences(docs: DataFrame, longest: int = 3, threshold: int = 10) -> DataFrame:
    """Exact counts of all sequences of 1 to ``longest`` words that occur ``threshold`` times in a language.

    Returns lang, phrase (words joined by a blank), words (their number) and n, and one row per
    language with the number of all its words, where phrase is null and words 0.  There are at
    least as many hash partitions as ``spark.sql.shuffle.partitions``, so a summary stays small
    when that setting grows with the data.
    """
    texts = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null")
    part_bits = max(PART_BITS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length())
    packs = texts.mapInArrow(_summaries(longest, part_bits), "part long, mass long, hashes binary, counts binary")
    slices = packs.repartition("part").sortWithinPartitions("part", F.col("mass").isNull()).mapInArrow(_frequent(threshold, part_bits), "part long, bits binary")
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    # The slices add up to the fixed size of the table.
    for row in slices.collect():
        size = len(row.bits)
        table[row.part * size:(row.part + 1) * size] = np.frombuffer(row.bits, np.uint8)
    counts = texts.mapInArrow(_counted(longest, table), "lang string, phrase string, words int, n long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(f"words = 0 or n >= {threshold}")


def phrases(docs: DataFrame, longest: int = 3, threshold: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times, cut in two parts that occur ``l`` and ``r`` times, scores
    floor(1,000,000 a² / (l r)) at the cut where that is lowest, the first of equals.  A phrase is
    left out when one longer phrase around it has ``share`` percent of its occurrences.  ``n`` is
    the number of words of the language.

    Words are separated by blanks and tabs and never joined across ``.,;:!?`` or a line end;
    A-Z count as lower case.  A null lang is ``und``, a null text has no words.  Equal scores
    rank by occurrences, then by the phrase's bytes.
    """
    found = cut_lineage(frequent_sequences(docs, longest, threshold), "sequences")
    totals = found.where("words = 0").select("lang", F.col("n").alias("total"))
    several = found.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    parts = F.split("phrase", " ")
    inner = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))")
    around = several.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    apart = several.join(around, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {share} * a")
    cuts = apart.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"), parts.alias("parts")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("parts", 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("parts", F.col("cut") + 1, F.size("parts")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    a, l, r = (f"cast({c} as {EXACT})" for c in "alr")
    scored = cuts.withColumn("score", F.expr(f"(1000000 * ({a} * {a})) div ({l} * {r})"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "at.l", "at.r", "at.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language of the documents."""
    return phrases(lake_table(spark, root, "documents"))
