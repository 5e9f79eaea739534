"""All documents whose word shingles overlap by a given Jaccard similarity, and the groups they form.

Two sets as similar as that must share a shingle among the first quarter of each, whatever fixed order
the shingles are put in. Rare shingles come first in three different orders: documents that share an
early shingle in the first order become candidates, and stay so only if they do in the others too. A
bit map of odd counts then bounds how much two sets differ, and what is left is compared in full.

A large group of copies would make a pair of each two of its members. So candidates are first paired
with one document of their shingle only, the hub: that with the most shingles in common with others,
which is usually the text that copies were made from. Whoever is alike forms a group, and only documents
of different groups are paired after that. No group is lost by it, since its members already hang
together. Copies that changed too much to be linked with the hub are paired with those alone that made
some of the same changes to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specguard.llm.components import connected_components
from specguard.llm.prefilter import maybe_in
from specguard.llm.storage import stored
from specguard.llm.wordhash import SPACED, hashed_words, mix, shingle_hashes

ORDERS = 3
#: Slots of the table of shingle counts, which has a fixed size however large the corpus is.
COUNT_BITS = 21
#: Rows in which one task's table of counts is passed on.
TABLE_PARTS = 64
#: Where a document stands to the hub of a shingle. Two can only be linked if their places add up to FAR + NEAR:
#: similarity keeps the triangle inequality, so nothing far from a hub is like what is linked with it.
#: Documents near the same hub are paired by the changes they share instead.
LINKED, NEAR, FAR, ANYWHERE = range(4)


def count_slots(shingles: np.ndarray) -> np.ndarray:
    """Slot of each shingle in the table of counts."""
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text."""
    for words in hashed_words(texts, SPACED):
        for first, stop in zip(words.row_words[:-1], words.row_words[1:]):
            found = np.sort(shingle_hashes(words.hash[first:stop], width))
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How often the shingles of each slot occur in documents of the whole corpus, in steps of a byte."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            held: list[np.ndarray] = []
            for shingles in shingle_sets(batch.column(0), width):
                held.append(shingles)
                if len(held) == 2048:
                    add(total, held)
            add(total, held)
        for k, part in enumerate(total.reshape(TABLE_PARTS, -1)):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([part.tobytes()])], names=["part", "counts"])

    def add(total: np.ndarray, held: list[np.ndarray]) -> None:
        if held:
            shingles = np.concatenate(held)
            held.clear()
            np.add(total, np.bincount(count_slots(shingles), minlength=1 << COUNT_BITS), out=total, casting="unsafe")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(counts.as_buffer(), np.uint32)
                sums[k] = sums[k] + counts if k in sums else counts.astype(np.uint64)
        for k, total in sums.items():
            # Order matters, not the count: a byte holds eight steps for each doubling.
            steps = np.minimum(255, 8 * np.log2(total + 1.0)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([steps.tobytes()])], names=["part", "counts"])

    shape = "part long, counts binary"
    parts = texts.mapInArrow(count, shape).repartition(TABLE_PARTS, "part").mapInArrow(add_up, shape).collect()
    ranks = np.zeros((TABLE_PARTS, (1 << COUNT_BITS) // TABLE_PARTS), np.uint8)
    for row in parts:
        ranks[row["part"]] = np.frombuffer(row["counts"], np.uint8)
    return ranks.reshape(-1)


def early(shingles: np.ndarray, order: int, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The shingles, rarest first in this order, of which a similar set must have one too.

    Later orders tell counts less finely and break ties by other hashes.
    """
    count = len(shingles) - -(-percent * len(shingles) // 100) + 1 if len(shingles) else 0
    return shingles[np.lexsort((mix(shingles ^ np.uint64(order)), ranks[count_slots(shingles)] >> 2 * order))[:count]]


def odd_map(shingles: np.ndarray) -> bytes:
    """Bits of the slots with an odd number of shingles, about two slots for each shingle."""
    slots = 64 << max(0, int(len(shingles) // 32).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many shingles are in only one of two sets, from their odd maps."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    fold = lambda m: np.bitwise_xor.reduce(m.reshape(-1, size), axis=0)
    return int(np.bitwise_count(fold(x) ^ fold(y)).sum())


def _summaries(width: int, percent: int, ranks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, digest, first, others, odd = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                size.append(len(shingles))
                sums = [int(np.sum(mix(shingles ^ np.uint64(k)), dtype=np.uint64)) for k in (101, 202)]
                digest.append(b"".join(s.to_bytes(8, "little") for s in sums))
                first.append(early(shingles, 0, ranks, percent).view(np.int64))
                # Two bytes of each shingle are enough to tell that two sets share none.
                others.append([np.unique(early(shingles, k, ranks, percent).astype(np.uint16)).tobytes() for k in range(1, ORDERS)])
                odd.append(odd_map(shingles))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(size, pa.int64()),
                    pa.array(digest, pa.binary()),
                    pa.array(first, pa.list_(pa.int64())),
                    pa.array(others, pa.list_(pa.binary())),
                    pa.array(odd, pa.binary()),
                ],
                names=["id", "n_shingles", "digest", "early", "others", "odd"],
            )

    return run


def _plausible(percent: int):
    """Keeps pairs that differ by little enough and, where only links count, share early shingles in all orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for row in zip(*(batch.column(name).to_pylist() for name in ("least", "n_shingles_a", "n_shingles_b", "others_a", "others_b", "odd_a", "odd_b"))):
                least, n_a, n_b, others_a, others_b, odd_a, odd_b = row
                share = least < percent or all(
                    len(np.intersect1d(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16), True)) for x, y in zip(others_a, others_b)
                )
                good.append(share and (100 + least) * least_difference(odd_a, odd_b) <= (100 - least) * (n_a + n_b))
            yield batch.select(["a", "b", "least"]).filter(pa.array(good, pa.bool_()))

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Groups of documents linked by similar sets of ``width``-word shingles.

    Two documents are linked when they share at least ``percent`` % of the shingles that either has. Words are
    runs between ASCII white space, with A-Z lower-cased; a shorter text is one shingle of all its words.
    Returns per row ``id``, ``n_shingles`` and ``component``, the smallest id reachable over links. Documents
    without words, null or empty, have no shingles and are linked with nothing. Ids should be unique; rows
    that repeat an id are taken for one document with all their links. An empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    ranks = shingle_counts(source.select("text"), width)
    all_sets = stored(
        source.mapInArrow(
            _summaries(width, percent, ranks),
            f"id {kind}, n_shingles long, digest binary, early array<long>, others array<binary>, odd binary",
        ),
        "shingle-summaries",
    )

    # Equal sets count as one from here on.
    equal = all_sets.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = stored(
        all_sets.join(equal.where("n > 1"), ["n_shingles", "digest"]).where("id <> first").select("id", "digest", "first"), "equal-sets"
    )
    single = maybe_in(all_sets, "id", copies).join(copies, ["id", "digest"], "left_anti")
    single = maybe_in(all_sets, "id", copies, present=False).unionByName(single)
    postings = single.select(F.explode("early").alias("shingle"), "id")
    shared = postings.groupBy("shingle").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("shingle")
    shared = stored(shared, "shared-shingles")
    postings = stored(maybe_in(postings, "shingle", shared).join(shared, "shingle"), "shared-postings")
    # Ids with several texts have no one place near a hub, so they meet all others.
    known = all_sets.groupBy("id").agg(F.min("n_shingles").alias("n_shingles"), (F.min("digest") < F.max("digest")).alias("several"))
    common = postings.groupBy("id").agg(F.count("*").alias("n")).join(known, "id")
    common = common.select("id", "several", (F.col("n") / F.col("n_shingles")).alias("share"))
    hubs = postings.join(common, "id").groupBy("shingle").agg(
        F.max(F.struct(~F.col("several"), "share", "id")).alias("best"), F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")
    )
    hubs = hubs.where("low < high").select("shingle", F.col("best.id").alias("hub"), (F.col("n") > 2).alias("crowded"))
    to_hub = stored(postings.join(hubs, "shingle").join(common.where("several").select("id", "several"), "id", "left"), "hub-postings")

    def compared(pairs: DataFrame) -> DataFrame:
        """Of ``a``, ``b`` pairs those with a similarity of their ``least`` %, and both sets."""
        sizes = beside(pairs, all_sets, "n_shingles")
        sizes = sizes.where(F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * F.col("least"))
        sizes = stored(sizes, "candidate-pairs")
        traits = maybe_in(all_sets, "id", ends(sizes)).select("id", "others", "odd")
        likely = beside(sizes, traits, "others", "odd").mapInArrow(_plausible(percent), f"a {kind}, b {kind}, least int")
        likely = stored(likely, "likely-pairs")
        # Whole sets only of documents that are left in a pair.
        texts = maybe_in(source, "id", ends(likely)).join(ends(likely), "id")
        full = stored(texts.mapInArrow(_full_sets(width), f"id {kind}, shingles array<long>"), "shingle-sets")
        both = F.size(F.array_intersect("shingles_a", "shingles_b"))
        either = F.size("shingles_a") + F.size("shingles_b") - both
        return beside(likely, full, "shingles").where(both * 100 >= either * F.col("least"))

    # How far from a hub a document is matters only where a third one may be like it. Two by themselves are linked or not.
    least = F.when(F.max("crowded"), max(0, 2 * percent - 100)).otherwise(percent).alias("least")
    pairs = to_hub.where("id <> hub").groupBy(F.col("id").alias("a"), F.col("hub").alias("b")).agg(least)
    close = stored(changes(compared(pairs), percent), "changes-to-hubs")
    stars = close.where("linked").select("a", "b")
    groups = connected_components(stars)
    component = F.coalesce("component", "id").alias("component")

    # By shingle: two documents with the same hub, unless the hub already tells that they can't be linked.
    place = close.groupBy(F.col("a").alias("id"), F.col("b").alias("hub")).agg(F.when(F.max("linked"), LINKED).otherwise(NEAR).alias("place"))
    crowded = to_hub.where("crowded")
    place = place.union(crowded.select(F.col("hub").alias("id"), "hub", F.lit(LINKED)).distinct())
    grouped = crowded.join(place, ["id", "hub"], "left").join(groups, "id", "left")
    grouped = grouped.select("shingle", "id", component, F.when(F.col("several"), ANYWHERE).otherwise(F.coalesce("place", F.lit(FAR))).alias("place"))
    mixed = grouped.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.max("place").alias("z"))
    grouped = stored(grouped.join(mixed.where(f"x < y and z >= {FAR}").select("shingle"), "shingle"), "undecided-shingles")
    by_shingle = meetings(grouped.where(F.col("place") >= FAR), grouped, ["shingle"])

    # By change: documents near the same hub, one of them not linked with it.
    open_hubs = close.where("not linked").select("b").distinct()
    edits = close.where(F.col("least") < percent).join(open_hubs, "b").dropDuplicates(["a", "b"]).join(groups.withColumnRenamed("id", "a"), "a", "left")
    edits = edits.select(F.col("b").alias("hub"), F.col("a").alias("id"), F.coalesce("component", "a").alias("component"), "linked", "common", F.explode("changes").alias("change"))
    edits = stored(edits, "changes")
    made = edits.groupBy("hub", "change").agg(F.count("*").alias("n")).where("n > 1")
    frequent_first = Window.partitionBy("hub", "id").orderBy(F.desc("n"), "change")
    edits = edits.join(made, ["hub", "change"]).withColumn("telling", F.row_number().over(frequent_first) > F.col("common"))
    edits = stored(edits.where("telling or not linked"), "shared-changes")
    apart = edits.where("not linked").withColumn("place", F.lit(FAR))
    by_change = meetings(apart, edits.where("linked").withColumn("place", F.lit(NEAR)), ["hub", "change"]).union(
        meetings(apart.where("telling"), apart.where("telling"), ["hub", "change"])
    )

    linked = compared(by_shingle.union(by_change).distinct().withColumn("least", F.lit(percent))).select("a", "b")
    links = stars.union(linked).union(copies.select(F.col("first").alias("a"), F.col("id").alias("b")))
    found = connected_components(links)
    return all_sets.select("id", "n_shingles").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def changes(pairs: DataFrame, percent: int) -> DataFrame:
    """How each set ``a`` differs from its hub ``b``: whether they are ``linked``, and the changed shingles.

    Sets x and y that differ from a hub h by X and Y differ from each other by |X| + |Y| - 2 |X and Y|, which a link
    limits to a share r of |x| + |y|. If y isn't linked with h, |Y| is over that share of |y| + |h|. So x and y
    have more than (|X| + r (|h| - |x|)) / 2 changes in common, rounded down as ``common``. In whatever fixed order,
    they can't all be among so many changes of X at one end: one is among the others.
    """
    changed = F.concat(F.array_except("shingles_a", "shingles_b"), F.array_except("shingles_b", "shingles_a"))
    size, n, n_hub = F.size("changes"), F.size("shingles_a"), F.size("shingles_b")
    common = F.floor((size * (100 + percent) + (n_hub - n) * (100 - percent)) / (2 * (100 + percent)))
    linked = size * (100 + percent) <= (n + n_hub) * (100 - percent)
    return pairs.withColumn("changes", changed).select("a", "b", "least", linked.alias("linked"), common.alias("common"), "changes")


def meetings(rows: DataFrame, others: DataFrame, block: list[str]) -> DataFrame:
    """Pairs ``a``, ``b`` of documents of one block but different groups, if their places allow a link.

    Each document meets the other groups of a block, and only then their members.
    """
    heads = others.select(*block, F.col("component").alias("other"), F.col("place").alias("there")).distinct()
    once = (F.col("component") < F.col("other")) | (F.col("there") < FAR)
    met = rows.join(heads, block).where((F.col("component") != F.col("other")) & (F.col("place") + F.col("there") >= FAR + NEAR) & once)
    met = met.select(*block, F.col("other").alias("component"), F.col("there").alias("place"), F.col("id").alias("a"))
    met = met.join(others.select(*block, "component", "place", F.col("id").alias("b")), [*block, "component", "place"])
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def beside(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Columns of both documents of each ``a``, ``b`` pair."""
    for side in ("b", "a"):
        pairs = pairs.join(table.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def ends(pairs: DataFrame) -> DataFrame:
    """All ids of ``a``, ``b`` pairs, once each."""
    return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return run
