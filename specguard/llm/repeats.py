"""Repeated lines and sentences across documents: the first occurrence stays, the others go.

Every line that isn't empty is compared as a whole. By default the sentences of longer lines are
compared too, so that a passage is also found in the middle of a line. Both are compared without
case, punctuation and spacing; lines of nothing but punctuation by their characters. Where each
unit stood in the original text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specguard.llm.storage import stored
from specguard.llm.wordhash import ALNUM, Words, hashed_words, mix

#: Sentences with fewer words are common speech rather than copies, unless they are a line of their own.
LEAST_WORDS = 5
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_STOP = np.isin(np.arange(256), list(b".!?"))
_WIDE_STOPS = [c.encode() for c in "。！？"]
_RATES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def sentence_ends(data: np.ndarray) -> np.ndarray:
    """Whether a sentence ends with each byte: at a stop before white space, or at a full-width stop."""
    ends = _STOP[data] & np.append(_SPACE[data[1:]], False)
    wide = np.zeros(len(data), bool)
    for a, b, c in _WIDE_STOPS:
        wide[2:] |= (data[2:] == c) & (data[1:-1] == b) & (data[:-2] == a)
    return ends | wide


def with_marks(words: Words) -> tuple[Words, np.ndarray]:
    """The words, and each character byte of lines without any; and which of them are real words."""
    data = words.data
    edges = np.union1d(np.flatnonzero(data == 10) + 1, words.row_bytes)
    bare = np.diff(np.searchsorted(words.start, edges)) == 0
    marks = np.flatnonzero(np.repeat(bare, np.diff(edges)) & ~_SPACE[data])
    start = np.concatenate((words.start, marks))
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.concatenate((words.end, marks + 1))[order]
    hashes = np.concatenate((words.hash, mix(data[marks].astype(np.uint64) + np.uint64(1))))[order]
    return replace(words, start=start, end=end, hash=hashes, row_words=np.searchsorted(start, words.row_bytes)), order < len(words.start)


def unit_bounds(words: Words, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each unit and the word after its last, over all rows, for units that end at the bytes in ``cut``."""
    total = np.concatenate(([0], np.cumsum(cut)))
    new = np.ones(len(words.start), bool)
    new[1:] = total[words.start[1:]] > total[words.start[:-1]]
    new[words.row_words[:-1][np.diff(words.row_words) > 0]] = True
    start = np.flatnonzero(new)
    return start, np.append(start[1:], len(new))


def run_digests(words: np.ndarray, start: np.ndarray, stop: np.ndarray, rate: int) -> np.ndarray:
    """Order-sensitive hash of the words of each run, independent of where the run stands."""
    powers = np.full(len(words) + 1, rate, np.uint64)
    powers[0] = 1
    back = np.full(len(words) + 1, pow(rate, -1, 2**64), np.uint64)
    back[0] = 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words ^ np.uint64(rate)) * np.cumprod(powers)[:-1])))
    return mix((total[stop] - total[start]) * np.cumprod(back)[start] + (stop - start).astype(np.uint64))


def _units(sentences: bool, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for plain in hashed_words(batch.column(1), ALNUM, ideographs=True):
                words, real = with_marks(plain)
                if not len(words.start):
                    continue
                count = np.concatenate(([0], np.cumsum(real)))
                line_end = words.data == 10
                start, stop = unit_bounds(words, line_end)
                if sentences:
                    first, last = unit_bounds(words, line_end | sentence_ends(words.data))
                    line = np.searchsorted(start, first, "right") - 1
                    part = (last - first < (stop - start)[line]) & (count[last] - count[first] >= least_words)
                    start, stop = np.append(start, first[part]), np.append(stop, last[part])
                    # A line comes before its sentences.
                    order = np.lexsort((-stop, start))
                    start, stop = start[order], stop[order]
                row = np.searchsorted(words.row_words, start, "right") - 1
                # Offsets count characters: bytes that continue a character don't count.
                chars = np.concatenate(([0], np.cumsum(words.data & 0xC0 != 0x80)))
                begin = words.start[start]
                end = np.minimum(np.append(words.start, len(words.data))[stop], words.row_bytes[row + 1])
                origin = chars[words.row_bytes[row]]
                unit = np.arange(len(start)) - np.searchsorted(row, row)
                column = lambda x: pa.array(x.astype(np.int64))
                digests = [run_digests(words.hash, start, stop, rate).view(np.int64) for rate in _RATES]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + words.first_row)),
                        *map(column, (unit, chars[begin] - origin, chars[end] - origin, count[stop] - count[start], *digests)),
                    ],
                    names=["id", "unit", "start", "end", "n_words", "digest", "digest2"],
                )

    return run


def repeated_units(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: bool = True, least_words: int = LEAST_WORDS
) -> DataFrame:
    """Every unit that already stands earlier, in a smaller id or further up in the same text.

    Returns ``id``, ``unit`` (its number in the text), ``start`` and ``end`` (character offsets in the original
    text, up to what follows), ``n_words``, ``first_id`` and ``first_unit`` (the occurrence that stays). Lines
    count whatever their length; sentences that are part of a line count from ``least_words`` words on, and have
    rows of their own also where the whole line repeats. Empty lines, empty and null texts have no rows. Of rows
    that repeat an id and its text each unit counts once. Nulls as ids rank first. An empty table gives an empty
    result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    units = stored(
        source.mapInArrow(
            _units(sentences, least_words),
            f"id {kind}, unit long, start long, end long, n_words long, digest long, digest2 long",
        ),
        "text-units",
    )
    key = ["digest", "digest2"]
    first = (
        units.groupBy(*key)
        .agg(F.min(F.struct("id", "unit")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select(*key, F.col("first.id").alias("first_id"), F.col("first.unit").alias("first_unit"))
    )
    again = ~(F.col("id").eqNullSafe(F.col("first_id")) & (F.col("unit") == F.col("first_unit")))
    return units.join(first, key).where(again).select("id", "unit", "start", "end", "n_words", "first_id", "first_unit")


def without_units(docs: DataFrame, units: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the given spans cut out of their texts; documents without spans stay as they are.

    Spans may lie within others.
    """
    spans = units.groupBy(F.col("id").alias("span_id")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    text = F.col(text_col)
    # Each piece between spans, and where the spans so far end.
    begin = F.struct(F.array().cast("array<string>").alias("kept"), F.lit(0).cast("long").alias("at"))
    piece = lambda at, stop: F.substring(text, at.cast("int") + 1, F.greatest(F.lit(0), (stop - at).cast("int")))
    step = lambda done, span: F.struct(
        F.concat(done["kept"], F.array(piece(done["at"], span["start"]))).alias("kept"), F.greatest(done["at"], span["end"]).alias("at")
    )
    kept = F.aggregate("spans", begin, step, lambda done: F.concat(F.array_join(done["kept"], ""), piece(done["at"], F.length(text))))
    joined = docs.join(spans, docs[id_col] == F.col("span_id"), "left")
    cut = F.when(F.col("spans").isNull(), text).otherwise(kept)
    return joined.withColumn(text_col, cut).select(*docs.columns)
