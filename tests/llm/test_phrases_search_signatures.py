"""Phrase mining, lexical search and the signature join against brute force, on small rows made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from specguard.llm import lexical_search, longtexts, phrases, signature_join
from specguard.llm.wordhash import ALNUM

SCHEMA = "doc_id long, text string, lang string, id long, f long, score string"


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_texts():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcDé\x01") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    words = lambda n: rng.choice([" ", "  ", "\t"]).join(rng.choice(vocabulary) for _ in range(n))
    fixed = [words(k) for k in (2, 3, 4, 6)]
    texts = [". ".join(rng.choice([words(rng.randint(1, 12)), rng.choice(fixed)]) for _ in range(rng.randint(1, 9))) for _ in range(150)]
    for base in texts[:12]:
        for _ in range(12):
            parts = (base + " " + texts[40]).split(" ")
            for _ in range(rng.randint(0, 9)):
                parts[rng.randrange(len(parts))] = rng.choice(vocabulary)
            texts.append(" ".join(parts[: rng.choice([None, -3, -9])]))
    return [*texts, None, "", " ", "...", "x", "a b", "a b", "A B", "one two three. " * 900, "é" * 70]


@pytest.fixture(scope="module")
def rows():
    return [(k * 3, t, ("aa", "bb", None)[k % 3], 7, 8, "y") for k, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def brute_phrases(rows, best, least):
    seen, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", low(text)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            seen[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in seen.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        ranked = []
        for p in found.keys() - inside:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


@pytest.mark.parametrize("best, least", [(2000, 30), (4, 3), (40, 4)])
def test_phrases(docs, rows, best, least):
    """Also where the first bar is too high for enough phrases to survive."""
    found = sorted(tuple(r) for r in phrases.collocations(docs, best=best, least=least).collect())
    assert found == brute_phrases([(r[2], r[1]) for r in rows], best, least) and found


def test_phrases_beyond_a_full_map(docs, rows, monkeypatch):
    monkeypatch.setattr(phrases, "LEAST_BITS", 6)
    monkeypatch.setattr(phrases, "MOST_BITS", 6)
    found = sorted(tuple(r) for r in phrases.collocations(docs, best=10, least=5).collect())
    assert found == brute_phrases([(r[2], r[1]) for r in rows], 10, 5)


def brute_search(docs, items, best):
    words = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    counts = [(k, Counter(words.findall(low(t)))) for k, t in docs]
    counts = [(k, c) for k, c in counts if c]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        ranked = []
        for k, c in counts:
            m = 10 + 90 * sum(c.values()) * total // length
            weight = lambda w: math.floor(1000 * math.log((2 * total + 2) / (2 * held[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(words.findall(low(text))) if w in c)
            if score:
                ranked.append((-score, k))
        out += [(item, i + 1, k, -s) for i, (s, k) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


@pytest.mark.parametrize("words, rows_at_once, block", [(4096, 1024, 256), (3, 5, 7)])
def test_search(spark, docs, rows, monkeypatch, words, rows_at_once, block):
    """Also in small tiles and blocks, over which ties must not change."""
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(lexical_search, "TILE_DOCS", rows_at_once)
    monkeypatch.setattr(lexical_search, "TILE_WORDS", words)
    items = [(k, t) for k, t in enumerate([rows[3][1], "a b c", None, "", "unheard-of", rows[60][1], *(r[1] for r in rows[80:86])])]
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == brute_search([r[:2] for r in rows], items, 10)


def brute_groups(rows, width, percent):
    sets = {}
    for k, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", low(text))
        sets[k] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {k: x if g == y else g for k, g in group.items()}
    return {(k, len(sets[k]), group[k], group[k] == k) for k in sets}


@pytest.mark.parametrize("width, percent", [(3, 85), (2, 80)])
def test_signature_join(docs, rows, width, percent):
    found = {tuple(r) for r in signature_join.signature_duplicates(docs, width=width, percent=percent).collect()}
    expected = brute_groups([r[:2] for r in rows], width, percent)
    assert found == expected and len({r[2] for r in expected}) < len(expected) - 20


def test_signature_join_of_one_large_group(spark):
    """Copies with ever more edits of one text: some are linked only with those that share their edits."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    rows, known = [], [list(base)]
    for k in range(260):
        parts = list(rng.choice(known))
        for _ in range(rng.randint(0, 4)):
            parts[rng.randrange(len(parts))] = f"e{rng.randrange(9000)}"
        known.append(parts)
        rows.append((k, " ".join(parts)))
    found = {tuple(r) for r in signature_join.signature_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_groups(rows, 3, 85)


OPERATORS = {
    "phrases": lambda d: phrases.collocations(d, least=1),
    "search": lambda d: lexical_search.search(d, d, item_col="doc_id"),
    "signatures": signature_join.signature_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_rows_without_values(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None,) * 6, (1, "some words that are here twice", "aa", 2, 3, "z")] * 2
    assert OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).count() >= 2


def test_long_texts_are_cut_between_words():
    text = "ab cde f " * 400
    parts, rows = longtexts.cut_texts(pa.array(["x", None, text, "y z", "q" * 999]), ALNUM == 0, 64)
    assert [b"".join(p for p, r in zip(parts.to_pylist(), rows) if r == k).decode() for k in range(5)] == ["x", "", text, "y z", "q" * 999]
    assert max(len(p) for p, r in zip(parts.to_pylist(), rows) if r == 2) < 80
    assert all(p.endswith(b" ") for p, r in zip(parts.to_pylist(), rows) if r == 2)
    total, row, word, times = lexical_search.term_counts(pa.array([text, None]), np.sort(np.array([5], np.uint64)))
    assert total.tolist() == [1200, 0] and not len(row)
