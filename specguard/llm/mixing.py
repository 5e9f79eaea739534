"""Mix sources to target weights by fitting whole documents into each source's word budget.

Documents are counted by exact length. A source's budget is filled with whole passes over the
source, then with an even share of every length, and what remains is fitted exactly by a bounded
knapsack over the lengths left. Which documents of a length are taken follows a seeded hash of
their ids, so a rerun takes the same ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specguard.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Budget that is left for the exact fit, in words.
EXACT_WORDS = 1 << 13
#: Documents of one source and length are ranked within this many seeded parts.
PARTS = 512


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source from ``source`` and ``size`` rows.

    Sources in code point order (null last) take the weights in turn. Together they share
    ``share`` of all words by weight; no target exceeds ``most`` times its source, and the excess
    goes to the others by weight. The level at which the shares settle is found by sorting the
    sources by how soon they reach their limit.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    table = F.array(*[F.lit(float(w)) for w in weights])
    by_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order))
        .withColumn("weight", F.get(table, (F.col("source_no") - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    soonest = Window.orderBy("full_at", "source_no")
    all_rows = Window.partitionBy()
    level = (share * F.sum("source_size").over(all_rows) - F.col("capped")) / (
        F.sum("weight").over(all_rows) - F.col("settled")
    )
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    return (
        by_source.withColumn("capped", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("settled", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(all_rows)["level"])
        .select("source", "source_no", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))
    )


def exact_fit(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length bring the sum closest to the budget from below.

    Bounded knapsack on bit sets: bit ``s`` is set when some choice sums to ``s`` words. Counts
    are split into powers of two, and the choice is read back from the last set to the first.
    """
    items, reach, seen = [], 1, []
    limit = (1 << (budget + 1)) - 1
    for i in np.argsort(-lengths, kind="stable"):
        length, left, step = int(lengths[i]), int(counts[i]), 1
        if not 0 < length <= budget:
            continue
        left = min(left, budget // length)
        while left:
            step = min(step, left)
            seen.append(reach)
            items.append((i, step, length * step))
            reach |= reach << (length * step) & limit
            left -= step
            step *= 2
        if reach >> budget & 1:
            break
    total, taken = reach.bit_length() - 1, np.zeros(len(lengths), np.int64)
    for (i, step, words), before in zip(reversed(items), reversed(seen)):
        if not before >> total & 1:
            taken[i] += step
            total -= words
    return taken


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, exact_words: int = EXACT_WORDS) -> np.ndarray:
    """Documents to take of each length so that their words come to the budget.

    An even share of every length first, then longer documents down to ``exact_words``, then the exact fit.
    """
    total = int((lengths * counts).sum())
    if total <= 0 or budget <= 0:
        return np.zeros(len(lengths), np.int64)
    taken = np.minimum(counts, np.floor(counts * (budget / total)).astype(np.int64))
    left = budget - int((taken * lengths).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= exact_words:
            break
        if lengths[i] > 0:
            more = max(0, min(int(counts[i] - taken[i]), (left - exact_words) // int(lengths[i])))
            taken[i] += more
            left -= more * int(lengths[i])
    return taken + exact_fit(lengths, counts - taken, max(0, left))


def _quota(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    rows["quota"] = fill_budget(rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), int(round(rows["budget"].iloc[0])))
    return rows[["source_no", "size", "quota"]]


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    Returns ``id``, ``source``, ``size`` (words between ASCII white space, 0 for null), ``source_size``,
    ``target`` and ``taken``, which is 0, 1 or 2 times the size, for every input row. Documents without
    words are taken 0 times. Rows that repeat an id are drawn as one of equal rank each. An empty
    table gives an empty result. Only lengths and counts are gathered per source, never its documents.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    targets = stored(source_targets(sized, weights, share, most), "source-targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    plan = targets.withColumn("passes", passes.cast("long")).withColumn(
        "budget", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))
    )
    drawn = F.xxhash64(F.lit(seed), F.col("id").cast("string"))
    same_source = sized["source"].eqNullSafe(plan["source"])
    numbered = sized.join(plan.drop("budget"), same_source).select(
        "id", sized["source"], "size", "source_no", "source_size", "target", "passes", drawn.alias("draw")
    ).withColumn("part", F.pmod("draw", F.lit(PARTS)))

    parts = numbered.groupBy("source_no", "size", "part").agg(F.count("*").alias("n"))
    lengths = parts.groupBy("source_no", "size").agg(F.sum("n").alias("n")).join(plan.select("source_no", "budget"), "source_no")
    quota = lengths.groupBy("source_no").applyInPandas(_quota, "source_no int, size long, quota long")
    earlier = Window.partitionBy("source_no", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(quota, ["source_no", "size"])
        .select("source_no", "size", "part", (F.col("quota") - F.col("before")).alias("open"))
    )
    rank = F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy("draw", "id"))
    return (
        numbered.withColumn("rank", rank)
        .join(shares, ["source_no", "size", "part"])
        .select(
            "id",
            "source",
            "size",
            "source_size",
            "target",
            (F.col("size") * (F.col("passes") + (F.col("rank") <= F.col("open")).cast("long"))).alias("taken"),
        )
    )
