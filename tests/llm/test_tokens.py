"""Token ids equal those of the tokenizers library, and files give them back."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lifeboat.llm import byte_pairs, token_counts, token_files, warc
from llm.brute import ODD_TEXTS


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(60).collect()
    return ODD_TEXTS + [r.text for r in rows]


def library(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def definition(name):
    return byte_pairs.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_byte_pairs_equal_the_library_and_decode(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    rows = byte_pairs.encode_and_decode(docs, definition("byte_bpe_50k.json")).orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == library("byte_bpe_50k.json", texts)
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    assert byte_pairs.encode_and_decode(docs.limit(0), definition("byte_bpe_50k.json")).count() == 0


def test_long_words_merge_like_short_ones():
    pairs = byte_pairs.byte_pairs(definition("byte_bpe_50k.json"))
    for word in ("the" * 15, "aaaaaaaaaaaaaaa", "ab" * 20):
        ids, sizes = pairs.encode_words([word.encode()])
        assert list(ids) == list(pairs.merge_long(pairs.byte_ids[np.frombuffer(word.encode(), np.uint8)])) and sizes[0] == len(ids)


def test_token_files(spark, texts, tmp_path):
    ids = [None, 5, 5, *range(10, 7 + len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, str(tmp_path / "ids"), definition("word_bpe_49k.json"))
    rows = token_files.token_starts(spark.read.parquet(str(tmp_path / "ids"))).withColumn(
        "crc", token_files.list_crc32(F.col("tokens"))).orderBy("start").collect()
    wanted = [i + [token_files.END_ID] for i in library("word_bpe_49k.json", texts)]
    assert sorted(r.tokens for r in rows) == sorted(wanted)
    assert [r.doc_id for r in rows] == ids
    assert [r.start for r in rows] == list(np.cumsum([0, *(len(r.tokens) for r in rows)])[:-1])
    assert all(r.crc == zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in rows)


@pytest.mark.parametrize("block_bytes", [4, 10, 1 << 20])
def test_counts_across_blocks(spark, tmp_path, block_bytes):
    files = {"a": [7, 8, 9, 0, 0, 1, 2, 0], "b": [0], "c": [5, 6], "d": [], "e": list(range(1, 30)) + [0, 3]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_counts.token_counts(spark, str(tmp_path), end_id=0, block_bytes=block_bytes).collect()
    found = sorted((r.file[-1], r.document, r.start, r.n_tokens, r.ended) for r in rows)
    assert found == [("a", 0, 0, 3, True), ("a", 1, 4, 0, True), ("a", 2, 5, 2, True), ("b", 0, 0, 0, True),
                     ("c", 0, 0, 2, False), ("e", 0, 0, 29, True), ("e", 1, 30, 1, False)]


def test_blocks_are_read_by_many_tasks(spark, tmp_path):
    """Rows of blocks are so small that Spark would plan a single task for all of them."""
    np.arange(5_000, dtype="<u2").tofile(tmp_path / "ids")
    blocks = token_counts.token_blocks(spark, str(tmp_path / "ids"), 2, 200)
    scanned = token_counts.scan_separators(blocks, 7, 2)
    assert blocks.count() == 50 and scanned.select(F.spark_partition_id()).distinct().count() > 20
    pages = spark.createDataFrame([(i, "u", "x" * 500) for i in range(60)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"))
    records = warc.read_archives(spark, str(tmp_path / "w"), 1_000)
    assert records.count() == 60 and records.select(F.spark_partition_id()).distinct().count() > 10
