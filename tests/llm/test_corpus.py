"""Corpus operators against plain Python versions, on small tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lifeboat.llm import (decontamination, language_id, near_duplicates, quality_rules, repeated_passages, spelling,
                          surrogates, warc, word_model)
from llm import brute


def table(spark, rows):
    """Rows of (doc_id, text) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, word string, n int")


def some_texts(seed, words, count=80):
    rng = random.Random(seed)
    return brute.ODD_TEXTS + [" ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 9, 40]))) for _ in range(count)]


@pytest.mark.parametrize("window", [3, 9])
def test_repeated_passages(spark, monkeypatch, window):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 4_000)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 2_000)
    texts = some_texts(window, "abc")
    rows = repeated_passages.remove_repeats(table(spark, enumerate(texts)), window).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept_text) for r in rows] == brute.without_repeats(texts, window)
    assert repeated_passages.remove_repeats(table(spark, [(1, None)]).limit(0)).count() == 0


@pytest.mark.parametrize("period", repeated_passages.COVERS)
def test_covers_align_every_pair_of_positions(period):
    cover = repeated_passages.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_CLASSES", 20)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(w if rng.random() > 0.01 * (i % 6) else f"x{rng.randrange(999)}" for w in base)) for i in range(70)]
    rows += [(100 + i, t) for i, t in enumerate(brute.ODD_TEXTS)] + [(None, "w1 w2"), (7, "other text of the same id")]
    found = near_duplicates.near_duplicate_groups(table(spark, rows), 4).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == sorted(
        (str(i), n, str(c)) for (i, _), (n, c) in zip(rows, brute.groups(rows, 4, 80)))
    assert near_duplicates.near_duplicate_groups(table(spark, rows).limit(0)).count() == 0


def test_decontamination(spark):
    texts = some_texts(5, ["red", "Green", "blue", "é"])
    items = [(1, "red green blue red green"), (2, "é É red"), (2, "é É red"), (3, None), (4, "..."), ("x", texts[-1])]
    benchmark = spark.createDataFrame([(str(i), t) for i, t in items], "item_id string, text string")
    rows = decontamination.benchmark_hits(table(spark, enumerate(texts)), benchmark, window=4).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == brute.contamination(texts, items, 4)
    assert decontamination.benchmark_hits(table(spark, [(1, "a")]), benchmark.limit(0)).first().n_hit == 0


def test_quality_counts(spark, tmp_path):
    texts = some_texts(6, ["a", "b", "c#", "\n"])
    docs = saved(spark, tmp_path / "docs", [(i, t, [None, "en"][i % 2]) for i, t in enumerate(texts)])
    rows = quality_rules.text_features(docs).orderBy("doc_id").collect()
    assert [tuple(r)[2:7] for r in rows] == [brute.repetition(t) for t in texts]
    assert quality_rules.judge(quality_rules.text_features(saved(spark, tmp_path / "none", []))).count() == 0


def saved(spark, path, rows):
    """Documents in several files, with a column of a name that the word counts use themselves."""
    (spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, block string")
     .repartition(3).write.parquet(str(path)))
    return spark.read.parquet(str(path))


def test_perplexity_equals_a_plain_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(word_model, "PENDING_WORDS", 50)
    monkeypatch.setattr(word_model, "ROWS_SENT", 7)
    rng = random.Random(8)
    words = [f"w{'abcdefgh'[i % 8]}{i}" for i in range(90)]
    texts = brute.ODD_TEXTS + [" ".join(rng.choices(words, [1 / (i + 1) for i in range(90)], k=30)) for _ in range(60)]
    docs = saved(spark, tmp_path / "docs", [(i, t, ["en", "xx", None][i % 7 % 3]) for i, t in enumerate(texts)])
    rows = word_model.in_blocks(docs).orderBy("doc_id").collect()
    model = spelling.fit_spelling(docs)
    expected = brute.word_perplexities([(r.text, r.lang, r.half) for r in rows],
                                       lambda code: float(model.log2_of(np.array([code], np.uint32))[0]),
                                       spelling.character_classes())
    found = [r.log2_perplexity for r in quality_rules.text_features(docs).orderBy("doc_id").collect()]
    assert len(set(r.block for r in rows)) > 1
    assert found == [e if e is None else pytest.approx(e, rel=1e-6) for e in expected]


def test_random_words_are_rejected(spark, sf_dir, tmp_path):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("lang = 'en'").select("doc_id", "text", "lang")
    texts = [r.text for r in docs.collect() if r.text]
    words, rng = sorted({w for t in texts for w in t.split()}), random.Random(9)
    drawn = [(-i, " ".join(rng.choices(words, k=80)), "en") for i in range(1, 101)]
    judged = quality_rules.judge(quality_rules.text_features(
        saved(spark, tmp_path / "docs", [tuple(r) for r in docs.collect()] + drawn))).where("not base_failed")
    kept = {r.drawn: r.share for r in judged.groupBy((F.col("doc_id") < 0).alias("drawn")).agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[True] < 0.05 and kept[False] > 0.9


def test_model_probabilities_add_up():
    rng = np.random.default_rng(1)
    codes, counts = np.unique(rng.integers(0, 6, (4, 4000)).T @ np.array([1 << 15, 1 << 10, 1 << 5, 1]), return_counts=True)
    model = spelling.KneserNey(codes.astype(np.uint32), counts)
    for context in (0, codes[5] >> 5, 31 << 10):
        total = (2.0 ** model.log2_of((context << 5) + np.arange(32, dtype=np.uint32))).sum()
        assert abs(total - 1) < 1e-3


def test_language_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf_dir).where("held_out").join(docs.where("lang is not null"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95
    odd = table(spark, enumerate([None, "", "12 $$"]))
    assert {r.l.lang_pred for r in odd.select(language_id.language(odd.text, {"en": b"the of"}).alias("l")).collect()} == {"und"}


def test_surrogates(spark):
    # All persons, numbers and passwords are made up for the test.
    texts = ["Call +1 (619) 555-0053 or 619-555-0053.", "ann.b4@mail8.example.com and ANN.b4@mail8.example.com",
             "card 4176065765772002", 'token = "841d82b07cb9b9f0"', "Mrs. Anna Lee met Mr. Lee at 84.244.29.119",
             "nothing, 12 or 3.4", None, "", "$1 x@y.org"]
    rows = surrogates.replace_entities(table(spark, enumerate(texts)), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [2, 2, 1, 1, 3, 0, 0, 0, 1]
    assert [r.text for r in rows[5:8]] == texts[5:8]
    first = rows[0].text
    assert first[5:9] == "+1 (" and first[10:13] != "555" and "".join(filter(str.isdigit, first))[1:11] == "".join(filter(str.isdigit, first))[11:]
    assert rows[1].text.split(" and ")[0] == rows[1].text.split(" and ")[1] != texts[1].split(" and ")[0]
    digits = [int(c) for c in reversed(rows[2].text[5:])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert rows[4].text.startswith("Mrs. ") and "84.244" not in rows[4].text


def test_addresses_are_replaced_whole(spark):
    # All addresses are made up for the test.
    local = ["bob", "_bob", "-bob", "+bob", ".bob", "%bob", "müller", "élan.ö", "иван", "李明"]
    texts = [f"to {name}@x.org_ now" for name in local] + ["写信给bob@x.org。"]
    rows = surrogates.replace_entities(table(spark, enumerate(texts)), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1] * len(texts)
    new = [r.text.removeprefix("to ").split("@")[0] for r in rows]
    assert new[1:6] == [mark + new[0] for mark in "_-+.%"] and new[0] != "bob"
    assert all(name.replace(".", "").isascii() and len(name) == len(old) for name, old in zip(new[6:10], local[6:]))
    assert new[10] == "写信给" + new[0]


def test_surrogates_stay_distinct(spark):
    # Many lone family names, so that first draws collide.
    found = spark.createDataFrame([("name", f"mr. name{i}") for i in range(200)], "kind string, known string")
    assert surrogates.assign_surrogates(found, "key").select("surrogate").distinct().count() == 200


def test_secrets_of_few_characters(spark):
    # All passwords are made up for the test.
    texts = ["Password: __________", "token = ----a--b--"] + [f"secret = ____{i:04}" for i in range(9950, 10_000)]
    docs = table(spark, enumerate(texts)).withColumn("n_replaced", F.lit(77))
    rows = surrogates.hide_personal_data(docs, "key").orderBy("doc_id").collect()
    assert [r.text for r in rows[:2]] == texts[:2] and {r.n_replaced for r in rows} == {77}
    assert len({r.text for r in rows[2:]}) == 50 and not {r.text for r in rows} & set(texts[2:])


def test_own_keys(spark, monkeypatch):
    docs = table(spark, [(1, "mail ann@x.org")])
    hidden = lambda: surrogates.hide_personal_data(docs).first().text
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    assert hidden() != hidden()
    monkeypatch.setenv("SURROGATE_KEY", "made up for the test")
    assert hidden() == hidden()


def test_signs_are_no_letters():
    assert [language_id._letters(t) for t in ("² ½ ①", "हिन्दी ²x")] == [b"", "हिन्दी x".encode()]


def test_names_keep_one_surname(spark):
    # All persons are made up for the test; there are far more surnames than the surrogates' list holds.
    others = ["Mr " + "".join("abcdefghij"[int(d)] for d in str(i)).capitalize() + "son" for i in range(100, 500)]
    texts = ["Mr John Jones, Mr Jones, Dr Jones, Dr John Jones, Mr Jack Jones", "Господин Иванов, Госпожа Иванова"] + others
    rows = surrogates.replace_entities(table(spark, enumerate(texts)), "key").orderBy("doc_id").collect()
    names = [name.split(" ")[1:] for name in rows[0].text.split(", ")]
    assert {name[-1] for name in names} == {names[1][0]} and names[0] == names[3] != names[4]
    assert len({r.text for r in rows[2:]} | {"Mr " + names[1][0]}) == len(others) + 1
    man, woman = (name.split(" ")[1] for name in rows[1].text.split(", "))
    assert woman == "-".join(part + "а" for part in man.split("-"))


@pytest.mark.parametrize("block_bytes", [900, 1 << 20])
def test_archives_with_records_inside_payloads(spark, tmp_path, block_bytes):
    # Payloads that hold the opening of a record, made up to mislead the reader.
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n"
    pages = [(i, f"http://a/{i}", fake * (i % 4) + "é" * (i % 7)) for i in range(60)] + [(None, None, None), (99, "a b\nc", "z")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), str(tmp_path / "w"))
    rows = warc.read_archives(spark, str(tmp_path / "w"), block_bytes).collect()
    assert len(rows) == len(pages)
    assert sorted(bytes(r.payload).decode() for r in rows if r.record_type == "response") == sorted({p[2] or "" for p in pages})


def test_archives_with_long_headers(spark, tmp_path):
    pages = [(i, "data:," + "a" * size, f"page {i}") for i, size in enumerate([70_000, 5, 300_000, 65_500, 9, 140_000])]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    for block_bytes in (50_000, 1 << 20):
        rows = warc.read_archives(spark, str(tmp_path / "w"), block_bytes).collect()
        assert sorted((r.target_uri, bytes(r.payload).decode()) for r in rows) == sorted(p[1:] for p in pages)


@pytest.mark.parametrize("damage", [lambda data: b"x" + data, lambda data: data + b"x" * 3000, lambda data: data[:-2]])
def test_damaged_archives_raise_an_error(spark, tmp_path, damage):
    # Archives corrupted on purpose for the test.
    pages = spark.createDataFrame([(1, "http://a", "b"), (2, "http://c", "d")], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"))
    (tmp_path / "damaged").write_bytes(damage(next((tmp_path / "w").glob("part-*")).read_bytes()))
    with pytest.raises(Exception, match="no record at|file ends before"):
        warc.read_archives(spark, str(tmp_path / "damaged"), 500).collect()


def test_pipeline_keeps_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.identify_language(spark, docs, small_dir)
    assert kept.columns == docs.columns and kept.count() > 0.95 * docs.count()
    out = corpus_pipeline.run(spark, small_dir)
    assert out.where("not exact").count() == 0 and out.count() > 0.7 * docs.count()


def test_near_duplicates_compare_and_move_texts_once(spark):
    # Made-up texts for the test: two near copies, a repeated row, and an id with two texts.
    words = [f"w{i}" for i in range(60)]
    texts = [(1, " ".join(words)), (2, " ".join(words[:-1])), (3, "a b c d e f"), (3, "a b c d e f"), (4, "g h"), (4, "i j")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs)
    assert "FlatMapGroupsInArrow" not in groups._jdf.queryExecution().executedPlan().toString()
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(map(tuple, kept.collect())) == [texts[0], texts[2], texts[4], texts[5]]


def test_near_duplicates_move_only_texts_of_group_members(spark):
    docs = spark.range(-500, 5_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    wanted = docs.where("doc_id % 50 = 0")
    found = {r.doc_id for r in near_duplicates.marked_texts(docs, wanted).collect()}
    assert found >= {r.doc_id for r in wanted.collect()} and len(found) < 200
