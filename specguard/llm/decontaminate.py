"""Benchmark items found in documents even when their numbers, names and units were changed.

Words are brought to a template: numbers, units after numbers, and capitalised words inside a
sentence become typed placeholders. Runs of template words are hashed and joined with those of the
benchmark. A match counts only if the placeholders were filled consistently: wherever the item
repeats a value, the document must repeat its replacement.

Whether a sentence begins with a name or with another word can't be seen from its capital letter. So
there are two templates, and in the second one the first words of sentences are placeholders as well.

Runs that are mostly placeholders say too little, so they are compared by their original words. Items
are also looked for word by word, whatever stands around them, which finds exact copies of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specguard.llm.wordhash import ALNUM, Words, hashed_words, shingle_hashes

WINDOW_WORDS = 8
#: Slots of the fixed-size map that tells which windows can't be in the benchmark.
MAP_BITS = 22
#: Kinds of windows: with placeholders, also for first words of sentences, and of original words alone.
TEMPLATE, FIRST_WORDS, EXACT = 0, 1, 2
NUMBER, UNIT, NAME = (np.uint64(k) for k in (11, 12, 13))

#: Words that count as units right after a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec seconds min minutes h hours days weeks months years "
    "meters metres miles inches feet grams kilograms pounds liters litres dollars euros usd eur percent degrees"
).split()
_UNIT_HASHES = np.sort(np.concatenate([w.hash for w in hashed_words(pa.array([" ".join(UNITS)]), ALNUM)]))
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?:\n"))


def template(words: Words, first_words: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Template word and whether it is a placeholder, for each word; capitalised ``first_words`` of sentences can be names too."""
    if not len(words.start):
        return words.hash, np.zeros(0, bool)
    data = words.data
    first = data[words.start]
    second = data[np.minimum(words.start + 1, len(data) - 1)]
    number = (first >= 48) & (first <= 57)
    follows = np.ones(len(first), bool)
    follows[words.row_words[:-1][np.diff(words.row_words) > 0]] = False
    place = np.searchsorted(_UNIT_HASHES, words.hash).clip(max=len(_UNIT_HASHES) - 1)
    unit = (_UNIT_HASHES[place] == words.hash) & follows & np.roll(number, 1)
    ends = np.concatenate(([0], np.cumsum(_SENTENCE_ENDS[data])))
    inside = follows & (ends[words.start] == ends[np.roll(words.end, 1)])
    # Capital letters of ASCII and of Latin-1, whose UTF-8 bytes are C3 80 to C3 9E.
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    name = capital & (inside | first_words)
    out = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, words.hash)))
    return out, number | unit | name


def _windows(width: int, short: tuple[int, ...] | None, slots: np.ndarray | None):
    """Rows of ``id, kind, window, word, n_words, plain, filled`` for windows of words; ``slots`` drops foreign ones.

    Windows of original words have ``width`` words or as many as a ``short`` item; without ``short``, as many as
    their own text if that is shorter. ``plain`` tells whether at least half of a window's words are literal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), ALNUM):
                values, row_size = words.hash.view(np.int64), np.diff(words.row_words)
                none = np.zeros(len(values), bool)
                sizes = range(1, width) if short is None else short
                for kind, size, (shaped, open_) in [
                    (TEMPLATE, width, template(words)),
                    (FIRST_WORDS, width, template(words, first_words=True)),
                    *((EXACT, n, (words.hash, none)) for n in (*sizes, width)),
                ]:
                    if len(shaped) < size:
                        continue
                    windows = shingle_hashes(shaped, size)
                    first = np.arange(len(windows))
                    row = np.searchsorted(words.row_words, first, "right") - 1
                    total = np.concatenate(([0], np.cumsum(open_)))
                    plain = total[first + size] - total[first] <= size // 2
                    windows = np.where(plain, windows, shingle_hashes(words.hash, size))
                    # A window stays within its row.
                    good = first + size <= words.row_words[row + 1]
                    if short is None and size < width:
                        good &= row_size[row] == size
                    if slots is not None:
                        place = windows & np.uint64((1 << MAP_BITS) - 1)
                        good &= slots[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
                    first, row, plain = first[good], row[good], plain[good]
                    filled = [values[k : k + size][open_[k : k + size]] if p else values[:0] for k, p in zip(first, plain)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(row + words.first_row)),
                            pa.array(np.full(len(first), kind), pa.int64()),
                            pa.array(windows[good].view(np.int64)),
                            pa.array(first - words.row_words[row], pa.int64()),
                            pa.array(row_size[row], pa.int64()),
                            pa.array(plain),
                            pa.array(filled, pa.list_(pa.int64())),
                        ],
                        names=["id", "kind", "window", "word", "n_words", "plain", "filled"],
                    )

    return run


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = WINDOW_WORDS,
    least_cover: float = 0.5,
) -> DataFrame:
    """Documents that hold a benchmark item, as given or with other numbers, names or units.

    Returns one row per document and item: ``id``, ``item``, ``item_words``, ``covered_words`` (words of the
    item inside matching windows), ``cover`` (their share, ``least_cover`` at least), ``first_word`` and
    ``last_word`` in the document, and ``changed`` (whether any placeholder was filled anew). Exact copies are
    always found, without regard to case and punctuation. Items with fewer than ``width`` words match only as
    exact copies, and what is mostly placeholders only together with other words of the item or as a whole.
    Texts without words match nothing. Repeated rows of either table count once. Empty tables give an empty
    result.

    Windows of the benchmark set bits in a map of fixed size, which is all that is sent to the tasks;
    document windows that pass it are joined by hash.
    """
    kind = lambda df: df.schema["id"].dataType.simpleString()
    shape = "id {}, kind long, window long, word long, n_words long, plain boolean, filled array<long>"
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))
    item_windows = items.mapInArrow(_windows(width, None, None), shape.format(kind(items))).select(
        F.col("id").alias("item"),
        "kind",
        "window",
        F.col("word").alias("item_word"),
        F.col("n_words").alias("item_words"),
        F.least("n_words", F.lit(width)).alias("size"),
        F.col("filled").alias("given"),
    )
    short = tuple(r["size"] for r in item_windows.select("size").distinct().where(F.col("size") < width).collect())
    bits = item_windows.select(F.expr(f"window & {(1 << MAP_BITS) - 1}").alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)
    slots = np.zeros(1 << MAP_BITS - 3, np.uint8)
    np.bitwise_or.at(slots, bits >> 3, (1 << (bits & 7)).astype(np.uint8))

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = source.mapInArrow(_windows(width, short, slots), shape.format(kind(source))).join(item_windows, ["kind", "window"])
    aligned = (
        found.groupBy("id", "item", "item_words", "size", "kind", (F.col("word") - F.col("item_word")).alias("shift"))
        .agg(
            F.collect_set("item_word").alias("at"),
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
            F.max("plain").alias("plain"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("given", "filled")))).alias("slots"),
        )
        .where(F.size("slots") == F.size(F.array_distinct("slots.given")))
        .where((F.col("kind") != EXACT) & F.col("plain") | (F.size("at") == F.col("item_words") - F.col("size") + 1))
    )
    places = F.array_distinct(F.flatten(F.collect_list(F.flatten(F.transform("at", lambda p: F.sequence(p, p + F.col("size") - 1))))))
    return (
        aligned.groupBy("id", "item", "item_words")
        .agg(
            F.size(places).cast("long").alias("covered_words"),
            F.min("first_word").alias("first_word"),
            F.max(F.col("last_word") + F.col("size") - 1).alias("last_word"),
            F.max(F.exists("slots", lambda s: s["given"] != s["filled"])).alias("changed"),
        )
        .withColumn("cover", F.col("covered_words") / F.col("item_words"))
        .where(F.col("cover") >= least_cover)
        .select("id", "item", "item_words", "covered_words", "cover", "first_word", "last_word", "changed")
    )
