"""The pipeline on documents made up for this test."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))
    clean = [words(40) for _ in range(8)]
    item = words(20)
    near = clean[1].split(" ")
    near[5] = "changed"
    rows = [(k, t, "xx", "s1", 1) for k, t in enumerate(clean)]
    rows += [(20, clean[0], "xx", "s2", 1), (21, " ".join(near), "xx", None, 1)]
    rows += [(22, None, None, "s1", 1), (23, "123 !!", "xx", "s1", 1), (24, f"{words(9)} {item} {words(9)}", "xx", "s1", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left == {20, *range(1, 8)}


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "some clean text", None), (2, None, None), (3, "12 !", None), (4, "ein anderer Text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {1, 4}


def test_rows_are_dropped_one_by_one(spark, tmp_path):
    """Rows that came twice, two texts under one id, and rows without an id."""
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))
    item, twice, clean, other = words(20), words(40), words(41), words(42)
    near = twice.rsplit(" ", 1)[0] + " changed"
    rows = [(9, near), (1, twice), (1, twice), (2, clean), (2, f"{words(9)} {item}"), (None, f"{item} {words(8)}"), (None, other), (2, "12 !")]
    spark.createDataFrame([(k, t, "xx", "s1") for k, t in rows], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = [(r["doc_id"], r["size"]) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(left, key=str) == [(1, 40), (2, 41), (None, 42)]


def test_first_stage_gives_each_row_a_key_of_its_own(spark):
    """Also where the documents have a column of that name, here with one value in all rows."""
    docs = spark.createDataFrame([(1, "abc def", 7, "en"), (1, "abc def", 7, "en"), (3, None, 7, "en")], "doc_id long, text string, row_key long, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs, "").collect()
    assert [r["doc_id"] for r in kept] == [1, 1] and len({r["row_key"] for r in kept}) == 2
