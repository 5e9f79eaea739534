"""Operators on text collections against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from specguard.llm import components, decontaminate, exact_dedup, language, licences, mixing, near_duplicates, pages, queries, repeats, substrings, tokens
from specguard.llm.prefilter import maybe_in

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id long, n_bytes string"
OPERATORS = {
    "exact": lambda d: exact_dedup.exact_duplicates(d),
    "near": lambda d: near_duplicates.near_duplicates(d),
    "mix": lambda d: mixing.mix_sources(d),
    "licences": lambda d: licences.scan_licences(d),
    "units": lambda d: repeats.repeated_units(d),
    "substrings": lambda d: substrings.remove_repeats(d),
    "tokens": lambda d: tokens.count_tokens(d),
    "language": lambda d: language.identify_languages(d, language.learn_languages(d)),
    "benchmark": lambda d: decontaminate.find_benchmark_items(d, d, item_col="doc_id"),
}


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_texts():
    """Random words with copies, small edits, shared passages, odd characters, empty and null texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeéñü") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    words = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = words(30)
    texts = [words(rng.randint(1, 90)) + rng.choice(["", ".", "\n"]) for _ in range(60)]
    for _ in range(40):
        parts = rng.choice(texts[:20]).split(" ")
        for _ in range(rng.randint(0, 3)):
            parts[rng.randrange(len(parts))] = rng.choice(vocabulary)
        texts.append(" ".join(parts))
    texts += [words(10) + " " + passage + " " + words(10) for _ in range(6)]
    return [*texts, None, "", " ", "\n\t", "x", "\x00 \x00", "a b", "a b", "A B", "one. " * 3000, "ü" * 70, "ü" * 71]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, t, ("aa", "bb", None)[k % 3], ("s1", "s2", None)[k % 3], 5, "x") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_without_values_and_repeated_rows(spark, name):
    rows = [(None, None, None, None, None, None), (1, "some words that are here twice", "aa", "s", 1, "y")] * 2
    assert OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).count() >= 0


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (7,)])
def test_exact_duplicates(docs, primes):
    """Also with a fingerprint so weak that different texts share it."""
    texts, groups = texts_of(docs), defaultdict(list)
    for k, t in texts.items():
        groups[t or ""].append(k)
    for r in exact_dedup.exact_duplicates(docs, primes=primes, chunk_bytes=16).collect():
        group = groups[texts[r["id"]] or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["id"] == max(group))
        assert r["text_sha256"] == hashlib.sha256((texts[r["id"]] or "").encode()).hexdigest()


def test_fingerprints_combine():
    a, b = "left part, ", "and the right one"
    whole, left, right = exact_dedup.fingerprints(pa.array([a + b, a, b]), chunk=4).tolist()
    for k, prime in enumerate(exact_dedup.PRIMES):
        assert exact_dedup.combine(left[k], right[k], len(a), prime) == whole[k]


def near_groups(texts):
    """Size of each document's shingle set and its group, from comparing all pairs of (id, text) rows."""
    sets = []
    for k, t in texts:
        words = SPACED.findall(low(t))
        sets.append((k, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    links = [(a, b) for a, x in sets for b, y in sets if x and 100 * len(x & y) >= 75 * len(x | y)]
    group, before = {k: k for k, _ in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = min(group[a], group[b])
    return {(k, len(s), group[k]) for k, s in sets}


def test_near_duplicates(docs):
    expected = near_groups(texts_of(docs).items())
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).select("id", "n_shingles", "component").collect()} == expected
    assert any(k != group for k, _, group in expected)


def test_near_duplicates_of_heavily_edited_copies(spark):
    """Copies around the limit of one text, copies of copies, and ids that stand for two texts."""
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [words(120)]
    for _ in range(160):
        copy = list(texts[0] if rng.random() < 0.7 else rng.choice(texts))
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = words(rng.randrange(3))
        texts.append(copy)
    rows = [(1000 - k if k % 10 else 7 * (k % 30), " ".join(t)) for k, t in enumerate(texts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = near_groups(rows)
    assert {tuple(r) for r in found.select("id", "n_shingles", "component").collect()} == expected
    assert len({group for _, _, group in expected}) > 5


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_prefilter_keeps_all_partners(spark):
    rows, keys = spark.range(2000), spark.range(0, 2000, 100)
    kept = {r["id"] for r in maybe_in(rows, "id", keys).collect()}
    assert set(range(0, 2000, 100)) <= kept and len(kept) < 100
    assert {r["id"] for r in maybe_in(rows, "id", keys, present=False).collect()} == set(range(2000)) - kept


def test_removed_substrings(docs):
    texts = {k: (t or "").encode() for k, t in texts_of(docs).items()}
    first = {}
    for k in sorted(texts):
        for i in range(len(texts[k]) - 49):
            first.setdefault(texts[k][i : i + 50], k)
    removed = 0
    for r in substrings.remove_repeats(docs).collect():
        text = texts[r["id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < r["id"]:
                gone[i : i + 50] = True
        assert bytes(r["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (r["n_bytes"], r["n_removed"]) == (len(text), gone.sum())
        assert sum(s["end"] - s["start"] for s in r["spans"]) == gone.sum()
        removed += gone.sum()
    assert removed


def test_repeated_units_leave_the_rest_of_the_text(spark):
    line = "This line stands in both of the texts."
    rows = [(1, f"Own words of the first.\n{line}\nMore of it é."), (2, f"Begins in another way. {line.upper()} And ends so."), (3, "Short.\nShort.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    units = repeats.repeated_units(docs)
    found, short = units.orderBy("id").collect()
    assert (short["id"], short["first_id"], short["unit"], short["first_unit"]) == (3, 3, 1, 0)
    assert (found["id"], found["first_id"]) == (2, 1) and rows[1][1][found["start"] : found["end"]] == line.upper() + " "
    left = {r["doc_id"]: r["text"] for r in repeats.without_units(docs, units).collect()}
    assert left == {1: rows[0][1], 2: "Begins in another way. And ends so.", 3: "Short.\n"}


def test_every_repeated_line_is_found_whole(spark):
    """Short lines, long lines of short sentences, lines without spaces, and lines of punctuation."""
    lines = ["All rights reserved.", "Oh! No! " * 75, "私は昨日東京へ行きました", "* * *", "x"]
    rows = [(k, f"Text number {k} begins.\n" + "\n\n".join(lines)) for k in (1, 2)] + [(3, "Own words. 彼は来た。私は昨日東京へ行きました。"), (4, "ー。私は昨日東京へ行きました。")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    units = repeats.repeated_units(docs)
    found = [(r["id"], rows[r["id"] - 1][1][r["start"] : r["end"]].strip()) for r in units.collect()]
    assert sorted(found) == sorted([*((2, line.strip()) for line in lines), (4, "私は昨日東京へ行きました。")])
    left = {r["doc_id"]: r["text"] for r in repeats.without_units(docs, units).collect()}
    assert left[2].split() == "Text number 2 begins.".split() and left[4] == "ー。"


def test_spans_within_spans_are_cut_once(spark):
    line = "The first part of it is long enough. The second part of it is as well."
    docs = spark.createDataFrame([(1, line), (2, f"Before.\n{line}\nAfter.")], "doc_id long, text string")
    units = repeats.repeated_units(docs)
    assert units.count() == 3
    assert {r["doc_id"]: r["text"] for r in repeats.without_units(docs, units).collect()} == {1: line, 2: "Before.\nAfter."}


def test_benchmark_item_with_other_numbers(spark):
    item = "A train with 12 wagons leaves the town of Ulm at 12 and needs 30 minutes for the way to the lake"
    changed = item.replace("12", "17").replace("30", "45").replace("Ulm", "Bonn")
    mixed = item.replace("12", "17", 1)
    texts = {1: f"before it {item} after it", 2: f"Words. {changed}.", 3: mixed, 4: "nothing of the kind " * 9, 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["id"]: r["changed"] for r in decontaminate.find_benchmark_items(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()}
    assert found[1] is False and found[2] is True and not {4, 5} & found.keys()


def leaks(spark, items, texts):
    docs, benchmark = (spark.createDataFrame(list(enumerate(x)), "doc_id long, text string") for x in (texts, items))
    return {(r["id"], r["item"]): r["changed"] for r in decontaminate.find_benchmark_items(docs, benchmark, item_col="doc_id").collect()}


def test_exact_copies_of_any_benchmark_item(spark):
    """Short items, items of numbers, and items after other words; texts that only share some of them stay."""
    items = ["What comes next: 2, 4, 8, 16, 32, 64, 128?", "What is the capital of France?", "Who wrote the long book about the whale?", "1 2 3 4 5 6 7 8 9 10 11 12 end"]
    texts = [f"They asked {item} And nobody knew." for item in items]
    clean = ["Powers are 2, 4, 8, 16, 32, 64, 128, 256.", "What is the capital of Spain? France is near.", "Count 1 2 3 4 5 6 7 8 9 10 11 12 13 14", None, ""]
    assert leaks(spark, items, texts + clean) == {(k, k): False for k in range(4)}


def test_benchmark_item_with_other_names_at_sentence_starts(spark):
    item = "Tom has 5 apples. Tom buys 3 pears. Ann eats 2 plums. How many are left?"
    changed = "Sam has 7 apples. Sam buys 4 pears. Eva eats 1 plums. How many are left?"
    mixed = changed.replace("Sam buys", "Eva buys").replace("Eva eats", "Sam eats")
    assert leaks(spark, [item], [changed, f"Solve this. {changed}", mixed]) == {(0, 0): True, (1, 0): True}


def test_licences(spark):
    texts = {
        1: "Code under the MIT License, or under the (MIT) license.",
        2: "GNU General Public License, version 3",
        3: "cc by",
        4: "x CC-BY-NC",
        5: None,
    }
    found = {r["id"]: r for r in licences.scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [p["word"] for p in found[1]["places"]] == [1, 6] and found[1]["named"] == ["mit"]
    assert found[2]["labels"] == ["gpl-3"] and found[2]["named"] == [] and 0 < found[2]["score"] < 1
    assert found[3]["labels"] == [] and found[4]["labels"] == ["cc-by-nc"] and found[5]["n_words"] == 0


def test_licence_phrases_stand_where_a_plain_search_finds_them(spark):
    """Made-up texts of licence words, with phrases that overlap, repeat words and share their rarest one."""
    naming = {"a b a": "x", "b a": "y", "a": "z", "c b a b": "x", "c b": "w", "under the mit license": "mit"}
    rng = random.Random(12)
    words = ["a", "b", "c", "A", "under", "the", "mit", "license", "under the MIT license"]
    texts = [None, "", "-", "a", *(rng.choice([" ", "-", ". "]).join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150))]
    texts.append("c b a b " * 90_000)
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), naming=naming)
    for r in found.collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(texts[r["id"]]))
        joined, places = " ".join(own) + " ", []
        begins = {0: 0}
        for k, w in enumerate(own):
            begins[k + 1] = begins[k] + len(w) + 1
        for phrase in naming:
            places += [(k, phrase) for k in range(len(own)) if joined.startswith(phrase + " ", begins[k])]
        assert r["n_words"] == len(own)
        assert sorted((p["word"], p["phrase"]) for p in r["places"]) == sorted(places)
        assert r["named"] == sorted({naming[p] for _, p in places})


def test_token_counts_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdefghij '\"\n\t.,éüñ日😀12² the ing") for _ in range(rng.randint(0, 80))) for _ in range(3000)]
    texts += ["<|endoftext|>a <|endoftext|>", "ab" * 5000, "a  b\n\n 'sabc \"'s", "word " * 30000]
    library = tokenizers.Tokenizer.from_file(path)
    counter = tokens.counter(path)
    assert [counter.count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_language_of_held_out_texts(spark):
    words = {"aa": "kala mana tiru soko pela", "bb": "grunt schtorf wickel zopf bracht", "cc": "ño ción dador las quera"}
    rng = random.Random(1)
    rows = [(lang, " ".join(rng.choice(w.split()) for _ in range(12))) for lang, w in words.items() for _ in range(60)]
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    asked = [(k, " ".join(rng.choice(w.split()) for _ in range(5))) for k, w in enumerate(words.values())] + [(7, "12 !"), (8, None), (9, "")]
    found = {r["id"]: r["language"] for r in language.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert found == {0: "aa", 1: "bb", 2: "cc", 7: "und", 8: "und", 9: "und"}


def test_mix_meets_targets_and_repeats_itself(docs):
    first, second = mixing.mix_sources(docs).collect(), mixing.mix_sources(docs).collect()
    assert sorted(first, key=str) == sorted(second, key=str)
    texts, by_source = texts_of(docs), defaultdict(list)
    for r in first:
        assert r["size"] == len(SPACED.findall(texts[r["id"]] or "")) and r["taken"] in (0, r["size"], 2 * r["size"])
        by_source[r["source"]].append(r)
    total = sum(r["size"] for r in first)
    assert sum(rows[0]["target"] for rows in by_source.values()) == pytest.approx(1.5 * total)
    for rows in by_source.values():
        assert rows[0]["target"] <= 2 * rows[0]["source_size"] + 1e-6
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 5


def test_exact_fit_is_the_best_sum():
    rng = np.random.default_rng(4)
    for _ in range(50):
        lengths, counts, budget = rng.integers(1, 12, 3) * 3, rng.integers(0, 4, 3), int(rng.integers(0, 60))
        taken = mixing.exact_fit(lengths, counts, budget)
        sums = {a * lengths[0] + b * lengths[1] + c * lengths[2] for a in range(counts[0] + 1) for b in range(counts[1] + 1) for c in range(counts[2] + 1)}
        assert (taken <= counts).all() and (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_page_text(spark):
    trees = pages.train_trees(spark)
    right = total = 0
    for page in pages.training_pages(120, seed=77):
        nodes = pages.elements(pages.read_page(page))
        kept = pages.kept_elements(nodes, trees.chance(pages.features(nodes)))
        wanted = np.array([n.parent is None or "data-keep" in n.attributes for n in nodes])
        right, total = right + (kept == wanted).sum(), total + len(nodes)
    assert right / total > 0.97
    page = (
        "<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Cats &amp; dogs</h1>"
        "<p>They live in\n many   houses,<br>and in the street.<p>Most people like them.</article><script>'<p>no</p>'</script>"
        "<div class='comments'><p>I like them too, very much.</p></div><footer>&copy; Someone</footer></body></html>"
    )
    # The same page as careless authors write it.
    careless = [
        page.replace("</head>", ""),
        page.replace("</head><body>", "<style />"),
        page.replace("<article>", "<svg/><article>").replace("<h1>", "<h1><svg width='5' />"),
        page.replace("<article>", "<article title=it's>"),
        page.replace("<article>", "<article title='a > b' lang=\"en\">"),
    ]
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), *enumerate(careless, 4)], "page_id long, html string")
    found = {r["id"]: r["text"] for r in pages.extract_main_text(rows, trees).collect()}
    text = "Cats & dogs\nThey live in many houses, and in the street.\nMost people like them."
    assert found == {1: text, 2: "", 3: ""} | {k: text for k, _ in enumerate(careless, 4)}


def test_page_report_has_one_row_per_page(spark, tmp_path):
    """Also for pages without an id and for ids that repeat."""
    rows = [(None, "u0", "<p>One."), (1, "u1", "<p>Two."), (1, "u2", None), (2, None, "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.page_text_report(spark, str(tmp_path)).select("page_id", "url").collect()
    assert sorted(map(tuple, found), key=str) == sorted(((k, url) for k, url, _ in rows), key=str)
