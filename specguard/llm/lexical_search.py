"""Ranking all documents for a set of search items by the rare words they share.

The words of a block of items form a small vocabulary. One pass over the documents keeps, of each, only
how often these words occur. A word's impact on a document falls with the document's length; impacts of many
documents times word weights of many items is a product of dense matrices, taken tile by tile in float64. All
factors are whole numbers, and a tile has so few words that its sums stay below 2**53: the products are exact, and
equal scores are ties whatever the tiles. Each task keeps the best documents of each item only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specguard.llm.longtexts import cut_texts
from specguard.llm.storage import stored
from specguard.llm.wordhash import ALNUM, hashed_words

#: Items and bytes of item text that one pass over the documents serves.
BLOCK_ITEMS, BLOCK_BYTES = 256, 1 << 20
#: Documents and words of a tile.
TILE_DOCS, TILE_WORDS = 1024, 4096
#: No impact is larger: a word that fills a whole document comes near it.
MOST_IMPACT = 10**6
#: Groups that the tasks' best documents of an item are merged in before the last merge.
MERGE_GROUPS = 64


def item_blocks(items: DataFrame) -> Iterator[list]:
    """Items in blocks of bounded size. An item with more text than that has a block of its own."""
    block, size = [], 0
    for row in items.toLocalIterator():
        more = len((row["text"] or "").encode())
        if block and (len(block) == BLOCK_ITEMS or size + more > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append(row)
        size += more
    if block:
        yield block


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and row, word and number of occurrences for the sorted hashes of a vocabulary."""
    parts, rows = cut_texts(texts, ALNUM == 0)
    total = np.zeros(len(texts), np.int64)
    found, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for words in hashed_words(parts, ALNUM):
        of = rows[words.first_row : words.first_row + words.rows]
        np.add.at(total, of, np.diff(words.row_words))
        place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1) if len(vocabulary) else np.zeros(0, np.int64)
        known = np.flatnonzero(vocabulary[place] == words.hash) if len(vocabulary) else place
        row = np.repeat(of, np.diff(words.row_words))[known]
        key, n = np.unique(row * len(vocabulary) + place[known], return_counts=True)
        found.append(key)
        times.append(n)
    key, where = np.unique(np.concatenate(found), return_inverse=True)
    n = np.bincount(where, np.concatenate(times), len(key)).astype(np.int64)
    return total, key // max(1, len(vocabulary)), key % max(1, len(vocabulary)), n


def _counted(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, row, word, times = term_counts(batch.column(1), vocabulary)
            starts = pa.array(np.searchsorted(row, np.arange(len(total) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(x, kind)) for x, kind in ((word, pa.int32()), (times, pa.int64()))]
            out = pa.RecordBatch.from_arrays([batch.column(0), pa.array(total), *lists], names=["id", "n", "words", "times"])
            yield out.filter(pa.array(total > 0))

    return run


def _holders(size: int):
    """How many of a task's documents hold each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        word = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(held[word])], names=["word", "held"])

    return run


def best_of(found: pa.Table, best: int) -> pa.Table:
    """The ``best`` rows of each item: highest score first, equal ones by id."""
    found = found.take(pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("id", "ascending")]))
    item = found["item"].to_numpy()
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return found.filter(pa.array(place < best))


def _ranked(items: list[np.ndarray], weights: np.ndarray, documents: int, length: int, best: int):
    """Scores tiles of documents against all items; ``items`` has the words of each."""
    step = max(1, min(TILE_WORDS, 2**53 // (MOST_IMPACT * max(1, int(weights.max(initial=1)))) - 1))

    def tile_scores(rows: np.ndarray, words: np.ndarray, impact: np.ndarray, count: int) -> np.ndarray:
        scores = np.zeros((count, len(items)), np.int64)
        for first in range(0, len(weights), step):
            stop = min(first + step, len(weights))
            inside = (words >= first) & (words < stop)
            left = np.zeros((count, stop - first))
            left[rows[inside], words[inside] - first] = impact[inside]
            right = np.zeros((stop - first, len(items)))
            for k, own in enumerate(items):
                own = own[(own >= first) & (own < stop)]
                right[own - first, k] = weights[own]
            scores += (left @ right).astype(np.int64)
        return scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            batch = batch.take(pc.array_sort_indices(batch.column(0)))
            for at in range(0, batch.num_rows, TILE_DOCS):
                tile = batch.slice(at, TILE_DOCS)
                # Whole numbers of any size: corpora can have more words than fit a product of 64 bits.
                norm = np.array([10 + 90 * n * documents // length for n in tile.column(1).to_pylist()], np.int64)
                words, times = (tile.column(k).flatten().to_numpy() for k in (2, 3))
                rows = np.repeat(np.arange(tile.num_rows), pc.list_value_length(tile.column(2)).to_numpy())
                impact = 10**9 * times // (1000 * times + 8 * norm[rows])
                scores = tile_scores(rows, words, impact, tile.num_rows)
                last = np.partition(scores, -min(best, len(scores)), axis=0)[-min(best, len(scores))]
                # Rows are in the order of their ids: of those that tie for the last place, the first ones stay.
                ties = scores == last
                good = (scores > last) | ties & (np.cumsum(ties, axis=0) <= best - (scores > last).sum(axis=0))
                doc, item = np.nonzero(good & (scores > 0))
                new = pa.table({"item": item, "id": tile.column(0).take(pa.array(doc)), "score": scores[doc, item]})
                kept = best_of(new if kept is None else pa.concat_tables([kept, new]), best)
        if kept is not None:
            yield from kept.to_batches()

    return run


def search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    best: int = 10,
) -> DataFrame:
    """The ``best`` documents for each item, as ``item``, ``rank`` from 1, ``id`` and ``score``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. A word counts
    once for an item however often the item has it. Equal scores are ranked by id, null ids last. Documents that
    share no word with an item aren't ranked for it, so null and empty texts, and items without known words,
    have no rows. Repeated rows are ranked each on their own; so are items that repeat an id.
    Every block of 256 items reads the documents once.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    kind, item_kind = source.schema["id"].dataType.simpleString(), asked.schema["item"].dataType.simpleString()
    spark, found = docs.sparkSession, None
    for block in item_blocks(asked):
        texts = pa.array([row["text"] for row in block], pa.string())
        words = [np.unique(w.hash[a:b]) for w in hashed_words(texts, ALNUM) for a, b in zip(w.row_words[:-1], w.row_words[1:])]
        vocabulary = np.unique(np.concatenate(words))
        if not len(vocabulary):
            continue
        counted = stored(source.mapInArrow(_counted(vocabulary), f"id {kind}, n long, words array<int>, times array<long>"), "word-counts")
        documents, length = counted.agg(F.count("*"), F.sum("n")).first()
        if not documents:
            continue
        held = np.zeros(len(vocabulary), np.int64)
        holders = counted.select("words").mapInArrow(_holders(len(vocabulary)), "word long, held long")
        for row in holders.groupBy("word").agg(F.sum("held").alias("held")).collect():
            held[row["word"]] = row["held"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)
        ranked = _ranked([np.searchsorted(vocabulary, own) for own in words], weights, documents, length, best)
        rows = counted.mapInArrow(ranked, f"item long, id {kind}, score long")
        order = (F.desc("score"), F.asc_nulls_last("id"))
        for group in (["item", F.pmod(F.hash("id"), F.lit(MERGE_GROUPS))], ["item"]):
            rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= best)
        names = spark.createDataFrame([(k, row["item"]) for k, row in enumerate(block)], f"number long, name {item_kind}")
        rows = rows.join(F.broadcast(names), F.col("item") == F.col("number")).select(F.col("name").alias("item"), "rank", "id", "score")
        found = rows if found is None else found.unionByName(rows)
    return found if found is not None else spark.createDataFrame([], f"item {item_kind}, rank int, id {kind}, score long")
