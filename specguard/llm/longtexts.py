"""Cutting long texts where no word or phrase crosses the cut, so that tasks hold only a bounded part at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 20


def cut_texts(texts: pa.Array, breaks: np.ndarray, limit: int = PART_BYTES) -> tuple[pa.Array, np.ndarray]:
    """The texts as UTF-8 parts of about ``limit`` bytes, and the row that each part belongs to.

    ``breaks`` tells of each byte value whether a text may be cut behind it. Texts are only cut there, so a
    part grows beyond the limit if it holds no such byte. Nulls are empty. The bytes aren't copied.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return texts, np.zeros(0, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    sizes = np.diff(bounds)
    if sizes.max() <= limit:
        return texts, np.arange(len(texts))
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    cuts, rows = [bounds[:1]], []
    for row, (first, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
        own = []
        at = first + limit
        while at < stop:
            found = np.flatnonzero(breaks[data[at : min(at + limit, stop)]])
            if len(found):
                own.append(at + found[0] + 1)
                at = own[-1]
            at += limit
        ends = np.unique(np.array([*own, stop], np.int64))
        cuts.append(ends)
        rows.append(np.full(len(ends), row))
    offsets = np.concatenate(cuts)
    parts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), texts.buffers()[2]])
    return parts, np.concatenate(rows)
