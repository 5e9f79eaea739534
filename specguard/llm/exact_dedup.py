"""Exact duplicates by polynomial fingerprints that combine over chunks, confirmed chunk by chunk.

Every text is hashed in chunks of fixed length. The hash of a joined text is the first part's
hash plus the second part's hash times the rate to the power of the first part's length, so
chunk hashes of any text, however long, add up to its fingerprint. Texts with equal length and
fingerprint are then compared chunk by chunk: the smallest and the largest chunk at each place
must be the same bytes. Both are combined on the map side, so a group that holds a third of all
rows sends one chunk per map task, not one per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specguard.llm.storage import stored
from specguard.llm.wordhash import text_slices

CHUNK_BYTES = 1 << 16
RATE = 1_000_003
#: Primes below 2**31, so that a chunk's sum of products stays below 2**64.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)


def _powers(rate: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(rate, done, prime)) % np.uint64(prime)
        done += step
    return out


def combine(left: int, right: int, left_bytes: int, prime: int) -> int:
    """Hash of two joined texts from their own hashes and the first one's length."""
    return (left + right * pow(RATE, left_bytes, prime)) % prime


def fingerprints(texts: pa.Array, primes: tuple[int, ...] = PRIMES, chunk: int = CHUNK_BYTES) -> np.ndarray:
    """One hash per text and prime; an empty or null text has 0."""
    out = np.zeros((len(texts), len(primes)), np.uint64)
    tables = [_powers(RATE, p, chunk) for p in primes]
    for row, data, bounds in text_slices(texts):
        size = np.diff(bounds)
        chunks = -(-size // chunk)
        if not chunks.sum():
            continue
        owner = np.repeat(np.arange(len(size)), chunks)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        start = bounds[owner] + place * chunk
        at = np.arange(len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
        values = data.astype(np.uint64) + np.uint64(1)
        for k, prime in enumerate(primes):
            p = np.uint64(prime)
            hashes = np.add.reduceat(values * tables[k][at], start) % p
            shift = _powers(pow(RATE, chunk, prime), prime, int(place.max()) + 1)
            sums = np.zeros(len(size), np.uint64)
            np.add.at(sums, owner, hashes * shift[place] % p)
            out[row : row + len(size), k] = sums % p
    return out


def _fingerprint_batches(primes: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            size, sha = [], []
            for _, data, bounds in text_slices(texts):
                size.append(np.diff(bounds))
                sha += [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
            hashes = fingerprints(texts, primes)
            marks = hashes.astype("<u4").tobytes()
            width = 4 * len(primes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.concatenate(size) if size else np.zeros(0, np.int64), pa.int64()),
                    pa.array([marks[i : i + width] for i in range(0, len(marks), width)], pa.binary()),
                    pa.array(sha, pa.string()),
                ],
                names=["id", "n_bytes", "fingerprint", "text_sha256"],
            )

    return run


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    primes: tuple[int, ...] = PRIMES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Groups of byte-identical texts; the row with the largest id stays.

    Returns one row per input row: ``id``, ``keep_id``, ``group_size``, ``kept``, ``n_bytes``,
    ``fingerprint`` and ``text_sha256``. A null text counts as empty, and all empty texts are
    equal. Rows that repeat an id are counted one by one and are kept or dropped together. Other
    columns are ignored. An empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    marked = stored(
        source.mapInArrow(_fingerprint_batches(primes), f"id {kind}, n_bytes long, fingerprint binary, text_sha256 string"),
        "fingerprints",
    )
    key = ["n_bytes", "fingerprint"]
    groups = marked.groupBy(*key).agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id")).where("group_size > 1")

    # Compare the texts behind equal fingerprints, chunk by chunk.
    members = marked.join(groups.select(*key), key).select("id", *key)
    raw = source.select("id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("raw"))
    places = F.sequence(F.lit(0), ((F.greatest(F.length("raw"), F.lit(1)) - 1) / chunk_bytes).cast("int"))
    chunks = (
        raw.join(members, "id")
        .where(F.length("raw") == F.col("n_bytes"))
        .select(*key, "raw", F.explode(places).alias("place"))
        .select(*key, "place", F.expr(f"substring(raw, place * {chunk_bytes} + 1, {chunk_bytes})").alias("piece"))
    )
    mixed = (
        chunks.groupBy(*key, "place")
        .agg(F.min("piece").alias("low"), F.max("piece").alias("high"))
        .where("low <> high")
        .select(*key, F.lit(True).alias("mixed"))
        .distinct()
    )
    mixed = stored(mixed, "mixed-groups")

    # Different texts behind one fingerprint are told apart by their SHA-256.
    split = marked.join(mixed, key).groupBy(*key, "text_sha256").agg(F.count("*").alias("own_size"), F.max("id").alias("own_keep"))
    return (
        marked.join(groups, key, "left")
        .join(split, [*key, "text_sha256"], "left")
        .select(
            "id",
            F.coalesce("own_keep", "keep_id", "id").alias("keep_id"),
            F.coalesce("own_size", "group_size", F.lit(1)).cast("long").alias("group_size"),
            "n_bytes",
            "fingerprint",
            "text_sha256",
        )
        .withColumn("kept", F.col("id") == F.col("keep_id"))
    )
