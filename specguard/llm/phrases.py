"""The strongest fixed phrases of each language: words that stand together far more often than apart.

A phrase that occurs a times and is cut in two parts with l and r occurrences scores 2000000 a / (l + r), at its
weakest cut. Counting all phrases of up to four words would shuffle a corpus several times over. But a phrase is no
more frequent than its beginning, and its first word stays in the first part: so a beginning that occurs b times and
whose first word occurs f times bounds the scores of all that can grow from it by 2000000 b / (f + b).

So phrases grow from the best beginnings first. All pairs of frequent words are counted. Of these, the best scores
give each language a bar, and only beginnings whose bound reaches the bar grow by a third and a fourth word. A strong
phrase may still fall, because nearly all its places belong to a longer one; longer phrases around those over the bar
are counted too. A language is settled once enough phrases over its bar survive. Where too few do, the bar falls and
more beginnings grow, until it is settled or nothing is left to grow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specguard.llm.longtexts import cut_texts
from specguard.llm.storage import stored
from specguard.llm.wordhash import Words, byte_table, hashed_words, shingle_hashes

LONGEST = 4
SCALE = 2_000_000
UNKNOWN = "und"
#: Words end at white space and at marks that end a piece; phrases don't reach over the latter.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORDS = byte_table(lambda b: b not in b" \t.,;:!?\n\x0b\x0c\r")
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Bytes of text whose phrases are counted before they leave the task.
RUN_BYTES = 1 << 21
#: Bits of a hash by which pairs of words are counted first. More than a map has, so that a map can tell them apart.
COUNTED_BITS = 40
#: Bits of a map of phrases. The largest is 8 MB, however many phrases there are; a full map lets more phrases be
#: counted, never fewer.
LEAST_BITS, MOST_BITS = 16, 26
#: The first bar lies at this many times the wanted number of phrases, and each further one as much lower again.
MARGIN = 4


class PhraseMap:
    """Bits for hashed phrases, small enough to go to every task."""

    def __init__(self, phrases: DataFrame):
        count = phrases.count()
        self.bits = min(max(LEAST_BITS, (16 * count).bit_length()), MOST_BITS)
        slot = F.shiftrightunsigned("key", 64 - self.bits)
        one = F.expr("shiftleft(1L, cast(slot & 63 as int))")
        words = phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(one).alias("bits"))
        found = words.toArrow()
        self.map = np.zeros(1 << self.bits - 6, np.uint64)
        self.map[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def among(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.bits)
        return (self.map[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def language_key(language: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little"))


def phrase_texts(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray, width: int) -> pa.Array:
    """The phrases that begin at the given words, lower-cased, with one space between words."""
    word = (first[:, None] + np.arange(width)).ravel()
    size = end[word] - start[word] + (np.arange(len(word)) % width < width - 1)
    stop = np.cumsum(size)
    place = np.arange(stop[-1] if len(stop) else 0) + np.repeat(start[word] - stop + size, size)
    text = LOWER[data[np.minimum(place, len(data) - 1)]]
    text[stop[np.arange(len(word)) % width < width - 1] - 1] = 32
    offsets = np.append(0, stop[width - 1 :: width]).astype(np.int32)
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(text))


@dataclass
class Places:
    """Where phrases stand in a run of texts: their first words, hashed keys, and languages."""

    words: Words
    first: np.ndarray
    key: np.ndarray
    code: np.ndarray
    names: pa.Array


def places(batches: Iterator[pa.RecordBatch], width: int, wanted) -> Iterator[Places]:
    """All places of wanted phrases of ``width`` words, in runs of bounded size. Of single words, all are wanted."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        names = languages.dictionary
        codes, keys = languages.indices.to_numpy(), np.array([language_key(x) for x in names.to_pylist()], np.uint64)
        parts, rows = cut_texts(batch.column(1), BREAKS)
        for words in hashed_words(parts, WORDS, RUN_BYTES):
            if len(words.hash) < width:
                continue
            row = np.repeat(np.arange(words.rows), np.diff(words.row_words))
            code = codes[rows[words.first_row + row]]
            piece = np.cumsum(BREAKS[words.data], dtype=np.int32)[words.start] + row  # grows at marks and from row to row
            first = np.flatnonzero(piece[: len(piece) - width + 1] == piece[width - 1 :])

            def key(start: int, stop: int) -> np.ndarray:
                return shingle_hashes(words.hash, stop - start)[start + first] ^ keys[code[first]]

            first = first[wanted(key)] if wanted else first
            yield Places(words, first, key(0, width), code[first], names)


def count_phrases(texts: DataFrame, width: int, wanted) -> DataFrame:
    """Occurrences ``f`` of phrases of ``width`` words by ``lang`` and ``phrase``, with a hash ``key``.

    ``wanted`` gets a function that returns the keys of a part of every phrase, from one word to another, and
    tells which phrases to count. With single words, a row with a null phrase has the number of all words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at in places(batches, width, wanted):
            own, index, times = np.unique(at.key, return_index=True, return_counts=True)
            phrases = phrase_texts(at.words.data, at.words.start, at.words.end, at.first[index], width)
            columns = [at.names.take(pa.array(at.code[index])), phrases, pa.array(own.view(np.int64)), pa.array(times, pa.int64())]
            if width == 1:
                n = len(at.names)
                seen = [at.names, pa.nulls(n, pa.string()), pa.nulls(n, pa.int64()), pa.array(np.bincount(at.code, minlength=n), pa.int64())]
                columns = [pa.concat_arrays(pair) for pair in zip(columns, seen)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "key", "f"])

    found = texts.mapInArrow(run, "lang string, phrase string, key long, f long")
    return found.groupBy("lang", "phrase").agg(F.max("key").alias("key"), F.sum("f").alias("f"))


def maybe_frequent(texts: DataFrame, width: int, wanted, least: int) -> PhraseMap:
    """Map of all wanted phrases with ``least`` occurrences, and of a few others.

    Most phrases are rare. Their places are counted by a part of their hash, which takes far less room than their texts;
    phrases that share it only seem more frequent than they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at in places(batches, width, wanted):
            own, times = np.unique(at.key >> np.uint64(64 - COUNTED_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(times, pa.int64())], names=["part", "f"])

    found = texts.mapInArrow(run, "part long, f long").groupBy("part").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return PhraseMap(stored(found.select(F.shiftleft("part", 64 - COUNTED_BITS).alias("key")), "frequent-parts"))


def ratio(a: Column, parts: Column) -> Column:
    """Score, rounded down; products may exceed 64 bits."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(8,0)"), parts.cast("decimal(20,0)"))


def run_of(first, size) -> Column:
    """``size`` words of a phrase from word ``first``, counted from 1."""
    return F.array_join(F.slice("words", first, size), " ")


def scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates with ``score``, ``l`` and ``r`` of their weakest cut, the first of equal ones.

    ``counts`` has all parts of phrases that can matter. A part that was not counted leaves its phrase without a
    score, and its text in ``missing``.
    """
    length = F.size("words")
    cuts = candidates.withColumn("words", F.split("phrase", " "))
    cuts = cuts.select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run_of(F.lit(1), F.col("k")).alias("left"), run_of(F.col("k") + 1, length - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side], "left")
    score = ratio(F.col("a"), F.col("l") + F.col("r"))
    best = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.when(score.isNotNull(), F.struct(score.alias("score"), "k", "l", "r"))).alias("cut"),
        F.max(F.when(F.col("r").isNull(), F.col("right")).when(F.col("l").isNull(), F.col("left"))).alias("missing"),
    )
    return best.select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r", "missing")


def without_parts(candidates: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """Candidates of which less than ``percent`` % stand inside one and the same longer phrase."""
    inner = longer.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 2)
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = inner.select("lang", "f", "words", F.explode(sizes).alias("size"))
    inner = inner.select("lang", "f", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("first"))
    inner = inner.groupBy("lang", run_of(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("f").alias("around"))
    kept = F.coalesce(F.col("around") * 100 < F.col("a") * percent, F.lit(True))
    return candidates.join(inner, ["lang", "phrase"], "left").where(kept).drop("around")


def bars(pairs: DataFrame, rank: int) -> DataFrame:
    """A score per language that about ``rank`` of its pairs reach; 0 where there are fewer."""
    steps = pairs.groupBy("lang", F.floor(F.col("score") / 100).alias("step")).agg(F.count("*").alias("n"))
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    steps = steps.select("lang", "step", reached.alias("reached"))
    return steps.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= rank, F.col("step") * 100)), F.lit(0)).alias("bar"))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", best: int = 2000, least: int = 30, absorbed: int = 80
) -> DataFrame:
    """The ``best`` phrases of two to four words of each language, with at least ``least`` occurrences.

    Words are runs without ASCII white space within pieces between the marks ``.,;:!?`` and line ends, with A-Z
    lower-cased. A phrase is left out if a longer one covers ``absorbed`` % of its places. Returns ``lang``,
    ``rank`` from 1, ``phrase``, its occurrences ``a``, those of its parts ``l`` and ``r``, the language's words
    ``n``, and ``score``. Ties go by occurrences, then by the phrase's bytes. A null language is ``und``. Null and
    empty texts have no phrases; repeated rows count each time. A language without frequent phrases has no rows.
    """
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    frequent = F.col("f") >= least
    counted = stored(count_phrases(source, 1, None).where(frequent | F.col("phrase").isNull()), "words")
    words, totals = counted.where("phrase is not null"), counted.where("phrase is null").select("lang", F.col("f").alias("n"))
    word_map = PhraseMap(words)
    likely = maybe_frequent(source, 2, lambda key: word_map.among(key(0, 1)) & word_map.among(key(1, 2)), least)
    pairs = stored(count_phrases(source, 2, lambda key: likely.among(key(0, 2))).where(frequent), "word-pairs")
    pair_map = PhraseMap(pairs)
    pair_scores = stored(scored(pairs.withColumnRenamed("f", "a"), words).join(pairs.select("lang", "phrase", "key"), ["lang", "phrase"]), "pair-scores")

    def bound(beginnings: DataFrame) -> DataFrame:
        """Beginnings from which a phrase over the bar may grow."""
        first = words.select("lang", F.col("phrase").alias("first"), F.col("f").alias("f1"))
        reach = ratio(F.col("f"), F.col("f1") + F.col("f")) >= F.col("bar")
        return beginnings.withColumn("first", F.substring_index("phrase", " ", 1)).join(first, ["lang", "first"]).join(bar, "lang").where(reach)

    def grown(width: int, beginnings: DataFrame, inner: DataFrame) -> DataFrame:
        """Counts of phrases that begin with some phrases or end with others, and are frequent throughout."""
        starts, ends = PhraseMap(beginnings), PhraseMap(inner)

        def wanted(key) -> np.ndarray:
            good = starts.among(key(0, width - 1)) | ends.among(key(1, width))
            for k in range(width - 1):
                good &= pair_map.among(key(k, k + 2))
            return good

        texts = source if settled is None else source.join(bar.select("lang"), "lang")
        return stored(count_phrases(texts, width, wanted).where(frequent), f"phrases-of-{width}")

    settled, rank = None, MARGIN * best
    bar = stored(bars(pair_scores, rank), "bars")
    while not bar.isEmpty():
        over = F.col("score") >= F.col("bar")
        triples = grown(3, bound(pairs), pair_scores.join(bar, "lang").where(over))
        known = words.unionByName(pairs).unionByName(triples)
        triple_scores = scored(triples.withColumnRenamed("f", "a"), known).join(triples.select("lang", "phrase", "key"), ["lang", "phrase"])
        triple_scores = stored(triple_scores, "triple-scores")
        fours = grown(4, bound(triples), triple_scores.join(bar, "lang").where(over))
        four_scores = stored(scored(fours.withColumnRenamed("f", "a"), known).join(bar, "lang"), "four-scores")
        # An end of three words whose own beginning was too weak to grow is counted where the other cuts pass the bar.
        missing = four_scores.where(over & F.col("missing").isNotNull()).select("lang", F.col("missing").alias("phrase")).distinct()
        if not missing.isEmpty():
            known = known.unionByName(stored(counts_of(source, missing, 3), "missing-parts"))
            four_scores = scored(fours.withColumnRenamed("f", "a"), known).join(bar, "lang")
        columns = ["lang", "phrase", "a", "l", "r", "score"]
        candidates = pair_scores.select(columns).unionByName(triple_scores.where("missing is null").select(columns)).join(bar, "lang")
        candidates = candidates.unionByName(four_scores.where("missing is null").select(*columns, "bar")).where(over)
        survivors = stored(without_parts(candidates, triples.unionByName(fours), absorbed), "surviving-phrases")
        enough = survivors.groupBy("lang").agg((F.count("*") >= best).alias("enough"))
        done = stored(bar.join(enough, "lang", "left").select("lang", (F.coalesce("enough", F.lit(False)) | (F.col("bar") == 0)).alias("done")), "settled")
        now = survivors.join(done.where("done"), "lang").select(columns)
        settled = now if settled is None else settled.unionByName(now)
        rank *= MARGIN
        bar = stored(bars(pair_scores, rank).join(done.where("not done"), "lang").select("lang", "bar"), "bars")

    if settled is None:
        settled = pair_scores.select("lang", "phrase", "a", "l", "r", "score").where("false")
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    for group in (["lang", F.pmod(F.hash("phrase"), F.lit(64))], ["lang"]):
        settled = settled.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= best)
    return settled.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def counts_of(texts: DataFrame, phrases: DataFrame, width: int) -> DataFrame:
    """Occurrences of given phrases of ``width`` words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = []
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = next(iter(hashed_words(pa.array([text.as_py()]), WORDS)))
                own.append(shingle_hashes(words.hash, width)[0] ^ language_key(language))
            yield pa.RecordBatch.from_arrays([pa.array(np.array(own, np.uint64).view(np.int64))], names=["key"])

    asked = PhraseMap(phrases.select("lang", "phrase").mapInArrow(keys, "key long"))
    return count_phrases(texts, width, lambda key: asked.among(key(0, width))).join(phrases, ["lang", "phrase"], "left_semi")
