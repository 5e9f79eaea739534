"""Remove every byte that lies in a long string which an earlier document already has.

Texts are parsed at triggers: places where the rolling hash of a few bytes is the lowest of its
surroundings. Triggers depend on the bytes around them alone, so a repeated string is parsed alike
wherever it stands, and the surroundings are chosen so that every string of the given length holds
one. Each trigger with all strings of that length around it makes a phrase. The dictionary of
phrases is resolved in two steps: by their hashes, phrases that an earlier document has in full go
entirely; only where a trigger has different phrases, their bytes are compared string by string.

Suffix arrays would sort every position of the dictionary. Most text is unique, so here phrases
without a partner are dropped first, and hashes of fixed-length strings group what is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specguard.llm.storage import stored
from specguard.llm.wordhash import mix, prefix_hashes, run_hashes, text_slices

TRIGGER_BYTES = 24
#: Trigger keys fall into so many groups; each makes its part of a map of 2**MAP_BITS bits.
GROUP_BITS, MAP_BITS = 8, 26


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    out, span = values, 1
    while span * 2 <= width:
        out, span = np.minimum(out[:-span], out[span:]), span * 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def triggers(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, row numbers and hashes of the triggers; each string of ``length`` bytes within a row holds one."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none.astype(np.uint64)
    sums = prefix_hashes(data)
    start = np.arange(len(data) - TRIGGER_BYTES + 1)
    grams = run_hashes(sums, start, start + TRIGGER_BYTES)
    around = length - TRIGGER_BYTES + 1
    low = lowest(grams, around)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(low)]
    low = np.where(np.arange(len(low)) + length <= bounds[row + 1], low, np.uint64(0))
    # A gram is a trigger if it is the lowest of any string that holds it: no more than the highest of their minima.
    edge = np.zeros(around - 1, np.uint64)
    place = np.flatnonzero(grams <= ~lowest(~np.concatenate((edge, low, edge)), around))
    # Triggers have low hashes; mixed again, they spread over groups and maps.
    return place, np.searchsorted(bounds, place, "right") - 1, mix(grams[place])


def _phrases(batch: pa.RecordBatch, length: int, known: np.ndarray | None):
    """Triggers of a batch, slice by slice: data, row, first and last byte of the phrase, trigger hash, phrase hash."""
    for first_row, data, bounds in text_slices(batch.column(1)):
        place, row, key = triggers(data, bounds, length)
        if known is not None and len(key):
            slot = key >> np.uint64(64 - MAP_BITS)
            good = known[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
            place, row, key = place[good], row[good], key[good]
        if len(key):
            low = np.maximum(place - (length - TRIGGER_BYTES), bounds[row])
            high = np.minimum(place + length, bounds[row + 1])
            phrase = mix(run_hashes(prefix_hashes(data), low, high) + (place - low).astype(np.uint64) * np.uint64(8191) + (high - low).astype(np.uint64))
            yield data, bounds[row], row + first_row, low, high, key, phrase


def _grouped(key: np.ndarray) -> pa.RecordBatch:
    """Sorted trigger keys by group: of each key the part that its group doesn't say."""
    group = (key >> np.uint64(64 - GROUP_BITS)).astype(np.int64)
    part = (key >> np.uint64(32 - GROUP_BITS)).astype(np.uint32)
    edge = np.searchsorted(group, np.arange((1 << GROUP_BITS) + 1))
    parts = [part[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:])]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(1 << GROUP_BITS)), pa.array(parts)], names=["part", "keys"])


def trigger_map(keys: DataFrame, repeated: bool, name: str) -> np.ndarray:
    """A bit map of grouped trigger keys, or of those that stand there more than once; few others share their bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for group, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(group, []).append(np.frombuffer(part.as_buffer(), np.uint32))
        for group in list(held):
            found = np.concatenate(held.pop(group))
            if repeated:
                found.sort()
                found = found[1:][found[1:] == found[:-1]]
            slots = np.zeros(1 << MAP_BITS - GROUP_BITS, bool)
            slots[found >> np.uint32(32 - MAP_BITS + GROUP_BITS)] = True
            yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([np.packbits(slots, bitorder="little").tobytes()])], names=["part", "keys"])

    known = np.zeros((1 << GROUP_BITS, 1 << MAP_BITS - GROUP_BITS - 3), np.uint8)
    for row in stored(keys.repartition(1 << GROUP_BITS, "part").mapInArrow(run, "part long, keys binary"), name).collect():
        known[row["part"]] = np.frombuffer(row["keys"], np.uint8)
    return known.reshape(-1)


def shared_triggers(texts: DataFrame, length: int) -> np.ndarray:
    """A bit map of the trigger hashes that stand in more than one document, and few others."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row.astype(np.uint64), key) for _, _, row, _, _, key, _ in _phrases(batch, length, None)]
            if not found:
                continue
            row, key = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((row, key))
            row, key = row[order], key[order]
            key = key[np.append(True, (key[1:] != key[:-1]) | (row[1:] != row[:-1]))]
            # Twice if it stands in several documents of this batch.
            count = np.ones(len(key), bool)
            count[2:] = (key[2:] != key[1:-1]) | (key[2:] != key[:-2])
            yield _grouped(key[count])

    return trigger_map(texts.mapInArrow(keys, "part long, keys binary"), True, "shared-triggers")


def first_of(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each entry the smallest id of its group."""
    order = np.lexsort((ids, groups))
    fresh = np.flatnonzero(np.append(True, groups[order][1:] != groups[order][:-1]))
    out = np.empty(len(ids), ids.dtype)
    out[order] = np.repeat(ids[order][fresh], np.diff(np.append(fresh, len(ids))))
    return out


def merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each owner with overlapping and touching ones joined."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    # Shift each owner's spans beyond the previous owner's, so that one running maximum serves all.
    shift = np.cumsum(np.append(0, owner[1:] != owner[:-1])) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    fresh = np.flatnonzero(np.append(True, start[1:] + shift[1:] > reach[:-1]))
    last = np.append(fresh[1:], len(owner)) - 1
    return owner[fresh], start[fresh], reach[last] - shift[last]


_HASHED = "trigger long, id long, start long, end long, phrase long"
_WHOLE = "id long, start long, end long, part long, keys binary"
_PHRASES = "trigger long, id long, start long, phrase binary"
_SPANS = "id long, start long, end long"
#: Phrases whose bytes are sent at once.
_SENT = 1 << 16


def _rows(shape: str, *columns) -> pa.RecordBatch:
    arrays = [x if isinstance(x, pa.Array) else pa.array(np.asarray(x).astype(np.int64)) for x in columns]
    return pa.RecordBatch.from_arrays(arrays, names=[column.split()[0] for column in shape.split(", ")])


def _marked(batch: pa.RecordBatch, length: int, known: np.ndarray):
    """Phrases of a batch slice by slice, with their ids and whether the batch has them under a smaller id."""
    found = list(_phrases(batch, length, known))
    if found:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        owner = [ids[x[2]] for x in found]
        again = np.concatenate(owner) > first_of(np.concatenate([x[6] for x in found]), np.concatenate(owner))
        edges = np.cumsum([len(who) for who in owner])[:-1]
        yield from zip(found, owner, np.split(again, edges))


def _hashed_phrases(length: int, known: np.ndarray):
    """Phrases by their hashes; spans that repeat within a batch come without one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (_, origin, _, low, high, key, phrase), who, old in _marked(batch, length, known):
                low, high, new = low - origin, high - origin, ~old
                spans = merged(who[old], low[old], high[old])
                yield _rows(_HASHED, spans[1], *spans, pa.nulls(len(spans[0]), pa.int64()))
                yield _rows(_HASHED, key[new].view(np.int64), who[new], low[new], high[new], phrase[new].view(np.int64))

    return run


def _whole_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of phrases that an earlier document has in full, and the triggers that have different phrases."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    known = table.column(4).is_null()
    spans = [table.filter(known).select([1, 2, 3])]
    trigger, ids, start, end, phrase = (x.to_numpy() for x in table.filter(pc.invert(known)).columns)
    spans.append(pa.Table.from_batches([_spans_of(ids, start, end, ids > first_of(phrase, ids))]))
    for batch in pa.concat_tables([x.cast(spans[1].schema) for x in spans]).to_batches():
        yield _rows(_WHOLE, *batch.columns, pa.nulls(batch.num_rows, pa.int64()), pa.nulls(batch.num_rows, pa.binary()))
    mixed = _grouped(np.unique(trigger[first_of(trigger, phrase) != phrase].view(np.uint64)))
    none = pa.nulls(mixed.num_rows, pa.int64())
    yield _rows(_WHOLE, none, none, none, *mixed.columns)


def _open_phrases(length: int, mixed: np.ndarray):
    """The bytes of each batch's first occurrence of every phrase whose trigger has different ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (data, origin, _, low, high, key, _), who, old in _marked(batch, length, mixed):
                fresh = np.flatnonzero(~old & (high - low >= length))
                for at in range(0, len(fresh), _SENT):
                    some = fresh[at : at + _SENT]
                    size = (high - low)[some]
                    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
                    content = data[np.repeat(low[some] - offsets[:-1], size) + np.arange(offsets[-1])]
                    phrases = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(content)])
                    yield _rows(_PHRASES, key[some].view(np.int64), who[some], (low - origin)[some], phrases)

    return run


def _compared_strings(length: int):
    """Repeated spans among the different phrases of the triggers in a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        trigger, ids, start = (table.column(k).to_numpy() for k in range(3))
        phrases = table.column(3)
        whole = np.concatenate([run_hashes(prefix_hashes(data), bounds[:-1], bounds[1:]) for _, data, bounds in text_slices(phrases)])
        # Whole copies are known already, and their first occurrence stands for them.
        mixed = (first_of(trigger, whole) != whole) | (first_of(trigger, ~whole) != ~whole)
        rest = np.flatnonzero((ids == first_of(whole, ids)) & mixed)
        hashes, owner, place = [], [], []
        for row, data, bounds in text_slices(phrases.take(pa.array(rest))):
            count = np.diff(bounds) - length + 1
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            begin = np.repeat(bounds[:-1], count) + inner
            hashes.append(run_hashes(prefix_hashes(data), begin, begin + length))
            owner.append(np.repeat(rest[row : row + len(count)], count))
            place.append(inner)
        if hashes:
            hashes, owner, place = map(np.concatenate, (hashes, owner, place))
            again = ids[owner] > first_of(hashes, ids[owner])
            place = place + start[owner]
            yield _spans_of(ids[owner], place, place + length, again)

    return run


def _spans_of(ids: np.ndarray, start: np.ndarray, end: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    return _rows(_SPANS, *merged(ids[chosen], start[chosen], end[chosen]))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that also start in a document with a smaller id.

    Returns ``id``, ``start`` and ``end`` in UTF-8 bytes; ranges of a document may overlap. Strings never cross
    documents and are judged on the texts as given. Ids are whole numbers; rows without one count as the
    first document. Rows that repeat an id are one document to each other, and should have the same text.
    """
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.col(text_col).cast("string").alias("text"))
    known = shared_triggers(source, length)
    hashed = source.mapInArrow(_hashed_phrases(length, known), _HASHED).repartition("trigger")
    whole = stored(hashed.mapInArrow(_whole_phrases, _WHOLE), "repeated-phrases")
    mixed = trigger_map(whole.where("part is not null").select("part", "keys"), False, "mixed-triggers")
    phrases = source.mapInArrow(_open_phrases(length, mixed), _PHRASES).repartition("trigger")
    strings = stored(phrases.mapInArrow(_compared_strings(length), _SPANS), "repeated-strings")
    return whole.where("part is null").select("id", "start", "end").union(strings)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Every text without the bytes that ``repeated_spans`` finds.

    Returns per row ``id``, ``n_bytes``, ``spans`` (the removed ranges, joined where they touch), ``n_removed`` and
    ``kept`` (the remaining bytes; a cut may fall inside a character). A null text counts as empty.
    An empty table gives an empty result.
    """
    spans = repeated_spans(docs, id_col, text_col, length)
    by_id = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("id", "span_id")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    same = F.coalesce("id", F.lit(-(2**63))) == F.col("span_id")
    joined = source.join(by_id, same, "left").select("id", "text", "spans.start", "spans.end")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = batch.column(2), batch.column(3)
            n_bytes, removed, ranges, kept, digests = [], [], [], [], []
            for row, data, bounds in text_slices(batch.column(1)):
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), row):
                    text, spans = data[a:b], []
                    if starts[k].is_valid:
                        low, high = (np.asarray(x[k].values.to_numpy()) for x in (starts, ends))
                        _, low, high = merged(np.zeros(len(low), np.int64), low, high)
                        gone = np.zeros(len(text) + 1, np.int64)
                        np.add.at(gone, np.minimum(low, len(text)), 1)
                        np.add.at(gone, np.minimum(high, len(text)), -1)
                        text = text[np.cumsum(gone)[:-1] == 0]
                        spans = [{"start": s, "end": e} for s, e in zip(low.tolist(), high.tolist())]
                    n_bytes.append(b - a)
                    removed.append(b - a - len(text))
                    ranges.append(spans)
                    kept.append(text.tobytes())
                    digests.append(hashlib.sha256(kept[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n_bytes, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                    pa.array(digests, pa.string()),
                ],
                names=["id", "n_bytes", "n_removed", "spans", "kept", "kept_sha256"],
            )

    shape = "id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary, kept_sha256 string"
    return joined.mapInArrow(run, shape)
