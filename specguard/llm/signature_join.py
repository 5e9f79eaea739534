"""Near-duplicate documents, joined by the coordinates of their MinHash signatures.

Every coordinate of a signature is the least of a document's shingles under one random order. Two documents agree in
a coordinate as often as their shingles overlap, so those that are to be linked agree in a certain number of
coordinates, but for a chance of one in a million. Documents are posted under their pairs of coordinate and value,
rarest first, and only as many of them that none which agrees often enough is missed. Documents with too few pairs
that any other has are skipped.

A list of thousands of copies isn't expanded into pairs. Each document of a list is first compared with one of them
only, its hub: the one with most coordinates in common with others, which is usually the text that copies were made
from. Documents linked with the hub hang together already. Of the rest, those that share less than half with the hub
can't be linked with the hub's group, and are compared with each other. The others changed the hub's text too much to
be linked with it. They can only be linked with documents that made the same changes, and are paired by these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specguard.llm.components import connected_components
from specguard.llm.prefilter import maybe_in
from specguard.llm.storage import stored
from specguard.llm.wordhash import SPACED, hashed_words, mix, shingle_hashes

COORDINATES = 32
#: Percentage of shingles in common with a hub from which on documents are paired by their changes.
NEAR = 50
#: Chance that a pair which is just similar enough has too few equal coordinates.
MISSED = 1e-6
_ORDERS = np.random.default_rng(1313).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(percent: int) -> int:
    """So many equal coordinates have all pairs that overlap by ``percent`` %, but for the accepted chance."""
    below, matches = 0.0, 0
    while True:
        below += math.comb(COORDINATES, matches) * (percent / 100) ** matches * (1 - percent / 100) ** (COORDINATES - matches)
        if below > MISSED:
            return max(1, matches)
        matches += 1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text."""
    for words in hashed_words(texts, SPACED):
        for first, stop in zip(words.row_words[:-1], words.row_words[1:]):
            yield np.unique(shingle_hashes(words.hash[first:stop], width))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Upper halves of the least values of the shingles in every order."""
    return np.array([(shingles * order).min() >> np.uint64(32) for order in _ORDERS], np.int64)


def digest(shingles: np.ndarray) -> bytes:
    """Equal for equal sets, and for no others."""
    sums = [np.sum(mix(shingles ^ np.uint64(seed)), dtype=np.uint64) for seed in (1, 2)]
    return b"".join(int(x).to_bytes(8, "little") for x in sums)


def _signed(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, own, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                size.append(len(shingles))
                own.append(digest(shingles) if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            columns = [batch.column(0), pa.array(size, pa.int64()), pa.array(own, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "node", "signature"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x for x in shingle_sets(batch.column(0), width) if len(x)]
            columns = [pa.array([digest(x) for x in sets], pa.binary()), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles"])

    return run


def _compared(percent: int):
    """How each set differs from its hub, if they share half of their shingles or more.

    Sets x and y that differ from a hub h by X and Y differ from each other by |X| + |Y| - 2 |X and Y|. They are linked
    if that is at most a share r of |x| + |y|. If one of them, y, isn't linked with h, |Y| is over r (|y| + |h|). So they
    have more than (|X| + r (|h| - |x|)) / 2 changes in common, rounded down as ``common``. And they have half of what
    |X| - r |x| and |Y| - r |y| add up to; ``needs`` is that in whole numbers.
    """
    part, whole = 100 - percent, 100 + percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, common, needs, changes = [], [], [], []
            for own, hub in zip(batch.column(2), batch.column(3)):
                own, hub = (np.asarray(x.values) for x in (own, hub))
                added, removed = np.setdiff1d(own, hub, True), np.setdiff1d(hub, own, True)
                both, either, size = len(own) - len(added), len(hub) + len(added), len(added) + len(removed)
                linked.append(100 * both >= percent * either)
                common.append(max(0, (size * whole + (len(hub) - len(own)) * part) // (2 * whole)))
                needs.append(size * whole - len(own) * part)
                changes.append(np.concatenate([added, removed]) if 100 * both >= NEAR * either else None)
            numbers = [pa.array(x, pa.int64()) for x in (common, needs)]
            columns = [*batch.columns[:2], pa.array(linked, pa.bool_()), *numbers, pa.array(changes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "hub", "linked", "common", "needs", "changes"])

    return run


def beside(pairs: DataFrame, table: DataFrame, column: str, *ends: str) -> DataFrame:
    """A column of ``table`` for both nodes of each pair, as ``x`` and ``y``."""
    for end, name in zip(ends, "xy"):
        pairs = pairs.join(table.select(F.col("node").alias(end), F.col(column).alias(name)), end)
    return pairs


def agreeing(pairs: DataFrame, nodes: DataFrame, matches: int, *ends: str) -> DataFrame:
    """Pairs whose signatures agree in so many coordinates."""
    equal = F.size(F.filter(F.zip_with("x", "y", lambda x, y: x == y), lambda same: same))
    return beside(pairs, nodes, "signature", *ends).where(equal >= matches).select(*ends)


def posted(nodes: DataFrame, matches: int) -> DataFrame:
    """``list`` and ``node``: each node under the rarest of its coordinates that others share.

    Its ``weight`` tells how many documents share them.
    """
    keys = nodes.select("node", F.posexplode("signature").alias("k", "value")).select("node", F.xxhash64("k", "value").alias("list"))
    common = stored(keys.groupBy("list").agg(F.count("*").alias("n")).where("n > 1"), "shared-coordinates")
    keys = maybe_in(keys, "list", common).join(common, "list").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "list"))).alias("lists"))
    keys = keys.where(F.size("lists") >= matches)
    weight = F.aggregate("lists", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    first = F.explode(F.slice("lists", F.lit(1), F.size("lists") - matches + 1)).alias("x")
    return keys.select("node", weight.alias("weight"), first).select("x.list", "node", "weight")


def met_in_lists(lists: DataFrame, hubs: DataFrame, close: DataFrame) -> DataFrame:
    """Pairs of a list's documents that aren't linked with its hub, one of them far from it."""
    near = close.where("changes is not null").select("node", "hub", "linked")
    open_ones = lists.join(hubs, "list").where("node <> hub").join(near, ["node", "hub"], "left").where("linked is null or not linked")
    open_ones = stored(open_ones.select("list", "node", F.col("linked").isNull().alias("far")), "far-from-hubs")
    far = open_ones.where("far").select("list", F.col("node").alias("a"))
    pairs = far.join(open_ones.select("list", F.col("node").alias("b"), F.col("far").alias("both")), "list")
    return pairs.where("a < b or (a > b and not both)").select("a", "b")


def met_by_changes(close: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that made some of the same changes to a hub, one of them not linked with it.

    Two that may be linked share more than ``common`` changes. So one of these is among the rarest changes of each,
    without that many of the most frequent ones. Behind the rarest change they share, enough others must be left.
    """
    close = close.where("changes is not null")
    close = close.join(close.where("not linked").select("hub").distinct(), "hub")
    rows = close.select("hub", "node", "linked", "common", "needs", F.explode("changes").alias("change"))
    rows = rows.select(F.xxhash64("hub", "change").alias("list"), "hub", "node", "linked", "common", "needs")
    shared = rows.groupBy("list").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked")).where("n > 1 and not all_linked")
    shared = stored(shared.select("list", "n"), "shared-changes")
    rows = maybe_in(rows, "list", shared).join(shared, "list")
    frequent_first = Window.partitionBy("hub", "node").orderBy(F.desc("n"), "list")
    rows = rows.withColumn("rest", F.row_number().over(frequent_first)).withColumn("telling", F.col("rest") > F.col("common"))
    rows = stored(rows.where("telling or not linked").select("list", "node", "linked", "telling", "rest", "needs"), "telling-changes")
    apart = rows.where("not linked").select("list", F.col("node").alias("a"), "telling", "rest", "needs")
    others = rows.where("telling").select("list", F.col("node").alias("b"), "linked", F.col("rest").alias("rest_b"), F.col("needs").alias("needs_b"))
    enough = F.least("rest", "rest_b") * 2 * (100 + percent) >= F.col("needs") + F.col("needs_b")
    once = F.col("linked") | (F.col("telling") & (F.col("a") < F.col("b")))
    return apart.join(others, "list").where(enough & once).select("a", "b")


def signature_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 85) -> DataFrame:
    """Groups of documents linked by an overlap of ``percent`` % of the ``width``-word shingles that either has.

    Words are runs between ASCII white space, with A-Z lower-cased; a shorter text is one shingle of all its words.
    Every link is confirmed on the full sets. Returns per row ``id``, ``n_shingles``, ``component``, the smallest id
    that links reach, and ``kept``, true for that id. Documents without words, null or empty, are linked with nothing
    and stay. Rows that repeat an id are documents of their own. An empty table gives an empty result. ``percent``
    must be over 75: the pairing relies on documents near a hub not being linked with those that share under half.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind, matches = source.schema["id"].dataType.simpleString(), least_matches(percent)
    signed = stored(source.mapInArrow(_signed(width), f"id {kind}, n_shingles long, node binary, signature array<long>"), "signatures")
    # Equal sets are one node; any of their texts serves to compare them.
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    nodes = stored(nodes, "nodes")
    lists = stored(posted(nodes, matches), "lists")
    sets = shingles_of(source, maybe_in(nodes, "node", lists.select("node").distinct()), width)

    hubs = lists.groupBy("list").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"), F.count("*").alias("n"))
    hubs = stored(hubs.where("n > 1").select("list", "hub"), "hubs")
    pairs = lists.join(hubs, "list").where("node <> hub").select("node", "hub").distinct()
    # A quarter of the coordinates is far less than documents agree in that share half of their shingles.
    pairs = stored(agreeing(pairs, nodes, COORDINATES // 4, "node", "hub"), "pairs-with-hubs")
    both = beside(pairs, sets, "shingles", "node", "hub").select("node", "hub", "x", "y")
    close = stored(both.mapInArrow(_compared(percent), "node binary, hub binary, linked boolean, common long, needs long, changes array<long>"), "near-hubs")
    links = close.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(links)

    pairs = met_in_lists(lists, hubs, close).union(met_by_changes(close, percent)).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    apart = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    pairs = stored(agreeing(pairs.where(apart).select("a", "b"), nodes, matches, "a", "b"), "other-pairs")
    shared = F.size(F.array_intersect("x", "y"))
    alike = shared * 100 >= (F.size("x") + F.size("y") - shared) * percent
    more = stored(beside(pairs, sets, "shingles", "a", "b").where(alike).select("a", "b"), "other-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    groups = nodes.join(groups.withColumnRenamed("id", "linked"), F.col("node") == F.col("linked"), "left")
    groups = groups.select("node", "id", F.coalesce("component", "node").alias("root"))
    groups = groups.join(groups.groupBy("root").agg(F.min("id").alias("component")), "root").select("node", "component")
    found = signed.select("id", "n_shingles", "node").join(groups, "node", "left")
    component = F.coalesce("component", "id")
    return found.select("id", "n_shingles", component.alias("component"), F.col("id").eqNullSafe(component).alias("kept"))


def shingles_of(source: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Full sets of some nodes, from the text of the smallest id that has them."""
    ids = nodes.select("id").distinct()
    texts = maybe_in(source, "id", ids).join(ids, "id").select("text")
    sets = texts.mapInArrow(_sets(width), "node binary, shingles array<long>").where("node is not null")
    return stored(sets.dropDuplicates(["node"]), "shingle-sets")
