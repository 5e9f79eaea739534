"""Language identification with one Bloom filter whose slots hold a bit per language.

An n-gram sets its language's bit in a few hashed slots. Reading the same slots of an unknown
n-gram and joining them with AND gives all languages that contain it at once. A text goes to the
language with the most n-grams found, after taking off those that a filter this full reports by
chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specguard.llm.wordhash import mix, text_slices

NGRAM_BYTES = (3, 5)
UNKNOWN = "und"


def ngram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position, lower-cased; positions too near the end are left out."""
    low = data.astype(np.uint64)
    low = np.where((low >= 65) & (low <= 90), low + np.uint64(32), low)
    low = np.where((low >= 9) & (low <= 13), np.uint64(32), low)
    n = max(0, len(low) - width + 1)
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total << np.uint64(8) | low[k : k + n]
    return mix(total)


@dataclass
class LanguageFilter:
    """Learned languages and the bit-sliced filter: ``slots[i, b]`` has the bits of languages 8b to 8b+7."""

    languages: list[str]
    slots: np.ndarray
    hashes: int

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owner: np.ndarray, slots_each: int = 16, hashes: int = 3) -> LanguageFilter:
        """``slots_each``: at least so many slots for each n-gram of the language with the most."""
        slot_bits = int(slots_each * np.bincount(owner, minlength=1).max()).bit_length()
        made = cls(languages, np.zeros((1 << slot_bits, -(-max(1, len(languages)) // 8)), np.uint8), hashes)
        for slot in made._places(grams):
            np.bitwise_or.at(made.slots, (slot, owner // 8), (1 << (owner % 8)).astype(np.uint8))
        return made

    def _places(self, grams: np.ndarray) -> list[np.ndarray]:
        mask = np.uint64(len(self.slots) - 1)
        step = grams >> np.uint64(32) | np.uint64(1)
        return [((grams + np.uint64(k) * step) & mask).astype(np.int64) for k in range(self.hashes)]

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram the bits of all languages whose filter contains it."""
        first, *others = self._places(grams)
        found = self.slots[first]
        for slot in others:
            found = found & self.slots[slot]
        return found

    def false_rate(self) -> np.ndarray:
        """Per language the share of foreign n-grams that its filter reports by chance."""
        bits = np.unpackbits(self.slots, axis=1, bitorder="little")[:, : len(self.languages)]
        return bits.mean(axis=0) ** self.hashes

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Per text and language the share of n-grams found, less those found by chance."""
        out = np.zeros((len(texts), len(self.languages)))
        chance = self.false_rate()
        for row, data, bounds in text_slices(texts):
            rows = len(bounds) - 1
            seen, hits = np.zeros(rows), np.zeros((rows, len(self.languages)))
            for width in NGRAM_BYTES:
                found = self.masks(ngram_hashes(data, width))
                stop = np.maximum(np.minimum(bounds[1:] - width + 1, len(found)), 0)
                start = np.minimum(bounds[:-1], stop)
                seen += stop - start
                for k in range(len(self.languages)):
                    total = np.zeros(len(found) + 1, np.int64)
                    np.cumsum(found[:, k // 8] >> (k % 8) & 1, out=total[1:])
                    hits[:, k] += total[stop] - total[start]
            expected = seen[:, None] * chance
            out[row : row + rows] = np.clip((hits - expected) / np.maximum(seen[:, None] - expected, 1e-9), 0, 1)
        return out


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's n-grams in a batch of (language, text) rows."""
    for batch in batches:
        names = batch.column(0).to_numpy(zero_copy_only=False)
        for name in np.unique(names.astype(str)):
            texts = batch.column(1).filter(pa.array(names == name))
            for _, data, bounds in text_slices(texts):
                for width in NGRAM_BYTES:
                    grams = ngram_hashes(data, width)
                    inside = np.searchsorted(bounds, np.arange(len(grams)), "right") == np.searchsorted(
                        bounds, np.arange(len(grams)) + width - 1, "right"
                    )
                    values, n = np.unique(grams[inside], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(n, pa.int64())],
                        names=["language", "gram", "n"],
                    )


def learn_languages(
    examples: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    sample_rows: int = 3000,
    least_share: float = 0.1,
) -> LanguageFilter:
    """Build the filter from labelled rows; rows without text or language are passed over.

    At most about ``sample_rows`` rows of each language are read, chosen by a hash of their text. Each
    language keeps all n-grams that it has more than once there, unless they are less than ``least_share``
    times as frequent as in another language: those count as quotations. The filter grows with the n-grams
    kept, which depend on the sample alone and not on the size of the corpus.
    """
    rows = examples.select(F.col(language_col).alias("language"), F.col(text_col).alias("text")).where(
        "language IS NOT NULL AND text IS NOT NULL"
    )
    sizes = rows.groupBy("language").count()
    chance = F.lit(float(sample_rows)) / F.col("count")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.join(F.broadcast(sizes), "language").where(draw < chance).select("language", "text")
    grams = sample.mapInArrow(_count_ngrams, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    by_language, by_gram = Window.partitionBy("language"), Window.partitionBy("gram")
    common = (
        grams.where("n > 1")
        .withColumn("share", F.col("n") / F.sum("n").over(by_language))
        .where(F.col("share") > 0)
        .withColumn("most", F.max("share").over(by_gram))
        .where(F.col("share") >= least_share * F.col("most"))
        .select("language", "gram")
        .toPandas()
    )
    languages = sorted(r["language"] for r in sizes.collect())
    owner = common["language"].map({name: k for k, name in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilter.build(languages, common["gram"].to_numpy(np.int64).view(np.uint64), owner)


def identify_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every text: ``id``, ``language``, ``score``, the share of its n-grams known there, and ``readable``.

    A null text, or one without any letter, is ``und`` with score 0. A text with letters always gets a
    learned language, the first by name if several fit equally well. If no language was learned, all
    texts are ``und``; ``readable`` still tells which have a letter. Only the text is looked at. The id may be of
    any type, also a struct of whole rows.
    """
    languages = np.array([*model.languages, UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readable = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(len(readable), len(languages) - 1), np.zeros(len(readable))
            if model.languages:
                shares = model.shares(batch.column(2))
                best = np.where(readable, shares.argmax(axis=1), best)
                score = np.where(readable, shares.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages[best].tolist(), pa.string()), pa.array(score), batch.column(1)],
                names=["id", "language", "score", "readable"],
            )

    text = F.col(text_col).cast("string")
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("readable"), text.alias("text"))
    shape = StructType([source.schema["id"]]).add("language", "string").add("score", "double").add("readable", "boolean")
    return source.mapInArrow(run, shape)
