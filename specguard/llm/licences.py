"""Licence scans with a positional index of rare licence words.

Each licence is known by a notice and by the key phrases that the notice must contain. The words of
all phrases are counted over the corpus, and the rarest word of each is posted with its position in
the phrase. A text's words are looked up in these postings once, however many licences there are. Where
a posted word stands, its phrase may start, and its other words are compared, the rarer ones first. A
licence is reported where all of its key phrases are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specguard.llm.wordhash import ALNUM, hashed_words


@dataclass(frozen=True)
class Licence:
    """A label, the notice it stands for, and the phrases of the notice that must not be missing."""

    label: str
    notice: str
    key_phrases: tuple[str, ...]


#: Phrases that name a licence by themselves.
NAMING_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual notices of public licences.
NOTICES = (
    Licence(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to "
        "do so subject to the following conditions the above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the software",
        ("permission is hereby granted free of charge", "to any person obtaining a copy"),
    ),
    Licence("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Licence("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    Licence("lgpl", "licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    Licence("agpl-3", "licensed under the gnu affero general public license version 3", ("gnu affero general public license",)),
    Licence("mpl-2", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Licence(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        ("redistribution and use in source and binary forms", "with or without modification"),
    ),
    Licence(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies",
        ("permission to use copy modify and or distribute",),
    ),
    Licence("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Licence("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Licence("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
)


def word_hashes(phrase: str) -> np.ndarray:
    return np.concatenate([w.hash for w in hashed_words(pa.array([phrase]), ALNUM)])


class PhraseIndex:
    """Postings of each phrase's rarest word, so that one look-up of a text's words serves all phrases at once."""

    def __init__(self, phrases: list[str], frequency: dict[int, int]):
        self.phrases = phrases
        words = [word_hashes(p) for p in phrases]
        self.length = np.array([len(w) for w in words], np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.words = np.concatenate(words)
        # Places of a phrase's words, rarest first.
        by_rarity = [sorted(range(len(w)), key=lambda k: (frequency.get(int(w[k]), 0), k)) for w in words]
        self.places = np.concatenate([np.array(p, np.int64) for p in by_rarity])
        rarest = self.words[self.first + self.places[self.first]]
        self.posted = np.argsort(rarest, kind="stable")
        self.keys = rarest[self.posted]

    def find(self, words: np.ndarray, row_words: np.ndarray) -> list[np.ndarray]:
        """Per phrase the first words of all places where it stands within one row, in order."""
        low, high = np.searchsorted(self.keys, words, "left"), np.searchsorted(self.keys, words, "right")
        hit = np.flatnonzero(high > low)
        n = (high - low)[hit]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        phrase = self.posted[np.repeat(low[hit], n) + nth]
        start = np.repeat(hit, n) - self.places[self.first[phrase]]
        end = start + self.length[phrase]
        inside = (start >= 0) & (end <= row_words[-1])
        inside &= np.searchsorted(row_words, start, "right") == np.searchsorted(row_words, end - 1, "right")
        phrase, start = phrase[inside], start[inside]
        for k in range(1, int(self.length.max())):
            # The next rarest word must stand at its place too; shorter phrases are through.
            more = k < self.length[phrase]
            place = self.places[self.first[phrase] + np.where(more, k, 0)]
            same = words[start + place] == self.words[self.first[phrase] + place]
            phrase, start = phrase[same], start[same]
        order = np.lexsort((start, phrase))
        return np.split(start[order], np.searchsorted(phrase[order], np.arange(1, len(self.phrases))))


def licence_word_counts(texts: DataFrame, phrases: list[str]) -> dict[int, int]:
    """In how many places of the corpus each licence word stands; one small row per task and word."""
    vocabulary = np.unique(np.concatenate([word_hashes(p) for p in phrases]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words in hashed_words(batch.column(0), ALNUM):
                place = np.searchsorted(vocabulary, words.hash).clip(max=len(vocabulary) - 1)
                total += np.bincount(place[vocabulary[place] == words.hash], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total)], names=["word", "n"])

    counts = texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r["word"] % 2**64: r["n"] for r in counts}


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    naming: dict[str, str] | None = None,
    notices: tuple[Licence, ...] = NOTICES,
) -> DataFrame:
    """Licences named or quoted in every text.

    Words are runs of ASCII letters, digits and characters beyond ASCII, lower-cased. Returns per row:
    ``id``, ``n_words``, ``places`` (phrase and first word of each place of a naming phrase, in order),
    ``named`` (labels of those phrases), ``labels`` (those and the licences whose notice has all of its key
    phrases in the text), and ``score``: 1 for a named licence, else the largest share of a notice's words
    that stand where the notice has them. A text without any, an empty or null text has empty lists and
    score 0. Every input row gives a row; an empty table gives none.
    """
    naming = NAMING_PHRASES if naming is None else naming
    keys = [key for licence in notices for key in licence.key_phrases]
    phrases = [*naming, *keys]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    index = PhraseIndex(phrases, licence_word_counts(source.select("text"), [*phrases, *(x.notice for x in notices)]))
    names = list(naming.values())
    notice_words = [word_hashes(x.notice) for x in notices]
    # Where each key phrase stands in its notice.
    owners = [n for n, licence in enumerate(notices) for _ in licence.key_phrases]
    in_notices = [index.find(words, np.array([0, len(words)])) for words in notice_words]
    inside = [int(in_notices[n][len(naming) + k][0]) for k, n in enumerate(owners)]

    def alike(words: np.ndarray, notice: np.ndarray, start: int) -> float:
        """Share of the notice's words that stand in the text where the notice would have them."""
        low, high = max(0, -start), min(len(notice), len(words) - start)
        return float((words[start + low : start + high] == notice[low:high]).sum()) / len(notice)

    def scan(words: np.ndarray, row_words: np.ndarray) -> tuple[list, list, list, list]:
        rows = len(row_words) - 1
        places, named, labels, score = ([[] for _ in range(rows)] for _ in range(4))
        found = index.find(words, row_words)
        for k, label in enumerate(names):
            for start, row in zip(found[k], np.searchsorted(row_words, found[k], "right") - 1):
                places[row].append({"phrase": phrases[k], "word": int(start - row_words[row])})
                named[row].append(label)
                score[row].append(1.0)
        k = len(names)
        for licence, notice in zip(notices, notice_words):
            own = range(k, k + len(licence.key_phrases))
            k = own.stop
            by_key = [np.searchsorted(row_words, found[j], "right") - 1 for j in own]
            for row in set(by_key[0]).intersection(*by_key[1:]):
                text = words[row_words[row] : row_words[row + 1]]
                starts = found[own.start][by_key[0] == row] - row_words[row] - inside[own.start - len(names)]
                labels[row].append(licence.label)
                score[row].append(max(alike(text, notice, int(s)) for s in starts))
        return places, named, labels, score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), ALNUM):
                places, named, labels, score = scan(words.hash, words.row_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first_row, words.rows),
                        pa.array(np.diff(words.row_words), pa.int64()),
                        pa.array([sorted(p, key=lambda x: x["word"]) for p in places], PLACES),
                        pa.array([sorted(set(x)) for x in named], pa.list_(pa.string())),
                        pa.array([sorted({*x, *y}) for x, y in zip(named, labels)], pa.list_(pa.string())),
                        pa.array([max(x, default=0.0) for x in score], pa.float64()),
                    ],
                    names=["id", "n_words", "places", "named", "labels", "score"],
                )

    return source.mapInArrow(
        run,
        f"id {source.schema['id'].dataType.simpleString()}, n_words long, places array<struct<phrase: string, word: long>>, "
        "named array<string>, labels array<string>, score double",
    )


PLACES = pa.list_(pa.struct([("phrase", pa.string()), ("word", pa.int64())]))
