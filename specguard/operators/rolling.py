"""Trailing-window profiles for many as-of days in one job, without a loop over days.

A line dated ``t`` counts for every as-of day ``D`` with ``valid_from <= D <= t + 30``
(``valid_from`` is normally ``t``; the scoring job uses ``t + 1`` for history lines so that
only the incoming lines of day ``D`` itself count).

Distinct counts do not add across days, so they are not computed per window. Instead,
each (key, attribute, value) has coverage intervals ``[valid_from, t + 30]``;
overlapping intervals are merged with a window over that value's dated rows, every
merged run emits ``+1`` at its start and ``-1`` after its end, and the distinct count of a
key on day ``D`` is the running sum of those deltas up to ``D``.

Lines are dealt to the tasks once, by key. All values of a line travel in one row and are spread
out, merged and counted where they arrive, so that the tables between the steps stay near the size of the
lines. Only the lines of a busy key, such as an address shared by many buyers, are dealt by value as well:
counts over different values add up, so no task gets all lines of such a key.

What is left per key is at most a few rows per calendar day. Line counts, weekly blocks and the time spread
are sums over the days of these rows that the window holds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specguard.functions.columns import day_number
from specguard.operators.profiles import week_flag_columns
from specguard.schema import IP_SUSPECT_THRESHOLDS, IP_WEEK_BLOCKS, PROFILES, WINDOW_DAYS

_SPAN = WINDOW_DAYS - 1
_MIDDLE_DAY = 20_000

#: Keys with more lines than this are dealt by value as well, to this many parts.
BUSY_LINES = 50_000
BUSY_PARTS = 64


def _kind_attrs(kinds: list[str]) -> list[str]:
    """Union of attribute suffixes over the kinds, in first-seen order."""
    out: list[str] = []
    for kind in kinds:
        for suffix in PROFILES[kind][1]:
            if suffix not in out:
                out.append(suffix)
    return out


def _keyed(lines: DataFrame, kinds: list[str], only: DataFrame | None = None) -> DataFrame:
    """Lines stacked once per key kind: (kind, k, ...) with a null key dropped.

    With ``only``, a few (kind, k) rows, each kind takes just the lines that have one of these keys."""
    if only is not None:
        parts = []
        for kind in kinds:
            keys = only.filter(F.col("kind") == kind).select("k").distinct()
            own = lines.withColumn("k", F.col(PROFILES[kind][0])).join(keys, "k", "left_semi")
            parts.append(own.withColumn("kind", F.lit(kind)))
        return reduce(DataFrame.unionByName, parts)
    keyed = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(PROFILES[kind][0]).alias("k")) for kind in kinds
    ]))
    return lines.select("*", keyed.alias("_kk")).select("*", "_kk.kind", "_kk.k").drop("_kk").filter(
        F.col("k").isNotNull()
    )


def _count_changes(keyed: DataFrame, kinds: list[str]) -> DataFrame:
    """(kind, k, day, c0, c1, ...): by how much the distinct count of each of the kind's attributes changes on a day.

    A value adds 1 where a merged coverage run of it starts, and takes 1 off after the run ends. A busy key has
    several rows for a day, which add up."""
    busy = keyed.groupBy("kind", "k").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUSY_LINES)
    # A table of n lines has at most 3 n / BUSY_LINES busy keys.
    marked = keyed.join(F.broadcast(busy.select("kind", "k", F.lit(True).alias("busy"))), ["kind", "k"], "left")
    values = _by_kind(kinds, lambda kind: F.array(*[F.col(src).cast("string") for src in PROFILES[kind][1].values()]))
    whole = F.array(F.struct(F.lit(0).alias("part"), F.lit(0).alias("first"), values.alias("vals")))
    single = F.transform(values, lambda v, i: F.struct(
        F.pmod(F.hash(v, i), F.lit(BUSY_PARTS)).alias("part"), i.alias("first"), F.array(v).alias("vals")))
    # A number of tasks, so that these aren't merged by their size on disk: rows grow once values are spread out.
    tasks = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = marked.select(
        "kind", "k", day_number(F.col("valid_from")).alias("s"), (day_number(F.col("date")) + _SPAN).alias("e"),
        F.inline(F.when(F.col("busy"), single).otherwise(whole)),
    ).repartition(tasks, "kind", "k", "part")
    spread = dealt.select("kind", "k", "part", "s", "e", "first", F.posexplode("vals").alias("pos", "val")).select(
        "kind", "k", "part", "s", "e", (F.col("first") + F.col("pos")).alias("attr"), "val")
    # The hash only makes the sort quick: values are still told apart by themselves.
    w = Window.partitionBy(F.xxhash64("k", "attr", "val"), "kind", "k", "part", "attr", "val").orderBy("s", "e")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    runs = spread.select(
        "kind", "k", "part", "attr", "s", "e", F.max("e").over(before).alias("prev_end"), F.lead("s").over(w).alias("next_s"))
    run_end = F.greatest("e", "prev_end")
    starts = F.when(F.col("prev_end").isNull() | (F.col("s") > F.col("prev_end")),
                    F.struct(F.col("s").alias("day"), F.lit(1).alias("delta")))
    ends = F.when(F.col("next_s").isNull() | (F.col("next_s") > run_end),
                  F.struct((run_end + 1).alias("day"), F.lit(-1).alias("delta")))
    events = runs.select("kind", "k", "part", "attr", F.explode(F.array(starts, ends)).alias("ev")).where("ev is not null")
    changes = [F.sum(F.when(F.col("attr") == i, F.col("ev.delta"))).alias(c) for i, c in enumerate(_count_columns(kinds))]
    return events.groupBy("kind", "k", "part", F.col("ev.day").alias("day")).agg(*changes).drop("part")


def _by_kind(kinds: list[str], value: Callable[[str], Column]) -> Column:
    """The value that belongs to a row's kind; null for other kinds."""
    return F.coalesce(*[F.when(F.col("kind") == kind, value(kind)) for kind in kinds])


def _count_columns(kinds: list[str]) -> list[str]:
    return [f"c{i}" for i in range(max(len(PROFILES[kind][1]) for kind in kinds))]


def _day_stats(keyed: DataFrame) -> DataFrame:
    """Per (kind, k, day): line count, and sums of order seconds and of their squares; ``_now`` holds those of
    lines that count from their own day on.

    Seconds count from the middle of the covered years; as whole numbers, their sums lose nothing."""
    second = F.round((F.col("timeutc") - F.lit(_MIDDLE_DAY)) * 86400).cast("decimal(12,0)")
    now = F.col("valid_from") <= F.col("date")
    figures = {"n": F.lit(1), "s1": second, "s2": (second * second).cast("decimal(24,0)")}
    return keyed.groupBy("kind", "k", day_number(F.col("date")).alias("day")).agg(
        *[F.sum(v).alias(c) for c, v in figures.items()],
        *[F.sum(F.when(now, v)).alias(f"{c}_now") for c, v in figures.items()])


def rolling_profiles(lines: DataFrame, targets: DataFrame, kinds: list[str] | None = None,
                     few: bool = False) -> DataFrame:
    """Profiles for (kind, k, as_of) targets of several key kinds in one pipeline.

    ``lines`` carry ``valid_from``, their date or the day after it, and should already be limited to the dates that can
    reach a target. With ``few`` targets, lines that share no key with one are left out first. Result: kind, k, as_of, one column per attribute suffix (null where
    the kind has no such attribute), n_lines, std_timeutc and weekly block counts."""
    kinds = kinds or list(PROFILES)
    t = targets.select("kind", "k", "as_of").distinct()
    keyed = _keyed(lines, kinds, t if few else None)
    counts, sums = _count_columns(kinds), ["n", "s1", "s2"]
    asked = t.select("kind", "k", day_number(F.col("as_of")).alias("day"), F.lit(True).alias("is_target"))
    rows = _count_changes(keyed, kinds).unionByName(_day_stats(keyed), True).unionByName(asked, True).repartition("kind", "k")
    days = rows.groupBy("kind", "k", "day").agg(
        *[F.sum(c).alias(c) for c in counts], *[F.first(c, True).alias(c) for s in sums for c in (s, f"{s}_now")],
        F.max("is_target").alias("is_target"))

    w = Window.partitionBy("kind", "k").orderBy("day")
    upto, past = w.rowsBetween(Window.unboundedPreceding, Window.currentRow), w.rangeBetween(-_SPAN, -1)
    zero = F.lit(0)
    # Block i of an as-of day D holds the days from D - 30 + 7 i on, seven of them.
    blocks = {f"_b{i}": F.coalesce(F.sum("n").over(w.rangeBetween(7 * i - _SPAN, 7 * i - _SPAN + 6)), zero) for i in range(IP_WEEK_BLOCKS)}
    now = days.select(
        "kind", "k", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("as_of"), "is_target",
        *[F.coalesce(F.sum(c).over(upto), zero).alias(c) for c in counts],
        *[(F.coalesce(F.sum(c).over(past), zero) + F.coalesce(f"{c}_now", zero)).cast("long" if c == "n" else "decimal(36,0)").alias(c)
          for c in sums],
        *[v.alias(b) for b, v in blocks.items()],
    ).where("is_target")
    # Seconds from the window's rounded mean are small enough for the product below, and leave the spread as it is.
    some = F.nullif(F.col("n"), F.lit(0))
    near = now.withColumn("mean", F.round(F.col("s1") / some).cast("decimal(12,0)")).withColumns({
        "d1": (F.col("s1") - F.col("n") * F.col("mean")).cast("double"),
        "d2": (F.col("s2") - F.lit(2) * F.col("mean") * F.col("s1").cast("decimal(22,0)") + F.col("n") * F.col("mean") * F.col("mean")).cast("double")})
    spread = F.greatest(F.col("d2") - F.col("d1") * F.col("d1") / some, F.lit(0.0))
    std = F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1)) / 86400)

    def count_of(attr: str) -> Column:
        owners = [kind for kind in kinds if attr in PROFILES[kind][1]]
        return _by_kind(owners, lambda kind: F.col(counts[list(PROFILES[kind][1]).index(attr)]))

    return near.select("kind", "k", "as_of", *[count_of(a).alias(a) for a in _kind_attrs(kinds)], some.alias("n_lines"),
                       std.alias("std_timeutc"), *[F.when(F.col("n") > 0, F.col(b)).alias(b) for b in blocks])


def profile_columns(profiles: DataFrame, kind: str, with_ip_flags: bool = False) -> DataFrame:
    """One kind's rows of :func:`rolling_profiles`, renamed to that kind's columns."""
    key, attrs = PROFILES[kind]
    p = profiles.filter(F.col("kind") == kind)
    cols = [F.col("k").alias(key), "as_of"] + [F.col(a).alias(f"{kind}_{a}") for a in attrs]
    cols.append(F.col("std_timeutc").alias(f"{kind}_std_timeutc"))
    if with_ip_flags:
        cols += [(F.col("n_lines") >= k).cast("int").alias(f"ip_suspect_30_{k}") for k in IP_SUSPECT_THRESHOLDS]
        cols += week_flag_columns([f"_b{i}" for i in range(IP_WEEK_BLOCKS)])
    return p.select(*cols)


def rolling_profile(lines: DataFrame, targets: DataFrame, kind: str, with_ip_flags: bool = False) -> DataFrame:
    """Profile of one ``kind`` for each distinct (key, as_of) row of ``targets``."""
    key, _ = PROFILES[kind]
    t = targets.select(F.lit(kind).alias("kind"), F.col(key).alias("k"), "as_of").filter(F.col("k").isNotNull())
    prof = rolling_profiles(lines, t, [kind])
    return profile_columns(prof, kind, with_ip_flags)
