"""Test the tokenizer, token count cache, entropy coder and token archive against the reference tokenizer libraries."""

import itertools
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import sha2, trim, unhex

from kerbstone.llm import rans
from kerbstone.llm.token_archive import read_token_archive, write_token_archive
from kerbstone.llm.token_counts import CACHE_SCHEMA, read_cached_counts, count_tokens
from kerbstone.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
    vocabulary_path,
)

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
            *(generate_text(seed % 30, 40) for seed in range(60)),
        ]
    ),
    (4, "one"),
    (None, "no id"),
]
FRAGMENTS = [
    *" \n\t\r\x1c \u0085 　.,!?'sStaé1€😀漢",
    "  ",
    "\n\n",
    "'ll",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
@example(texts=["\n\n", ".", "\n\n<|endoftext|>"])
def test_fragment_encoding_matches_whole_text_encoding(tokenizer, texts):
    assert encode_texts(tokenizer, texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_fragment_cache_is_compact_and_avoids_reencoding(monkeypatch):
    tokenizer = Tokenizer()
    words = list(map("".join, itertools.product("aeinorstl", repeat=5)))
    text = " ".join(words)
    encode_texts(tokenizer, ["load the vocabulary"])
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encode_texts(tokenizer, [text])
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 50 * len(words)
    monkeypatch.setattr(tokenizer, "_encoder", None)
    assert encode_texts(tokenizer, [text]) == [reference_token_ids(text)]


def test_custom_vocabularies_match_reference_libraries():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    spm_path = vocabulary_path("piece_bpe_32k.model")
    hf_path = vocabulary_path("word_bpe_49k.json")
    assert encode_texts(
        Tokenizer(spm_path), texts
    ) == sentencepiece.SentencePieceProcessor(model_file=spm_path).encode(texts)
    expected = tokenizers.Tokenizer.from_file(hf_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(Tokenizer(hf_path), texts) == [
        encoding.ids for encoding in expected
    ]
    assert Tokenizer(hf_path).digest != Tokenizer(spm_path).digest


def test_counts_match_reference_and_each_distinct_text_is_cached_once(
    spark, tokenizer, tmp_path
):
    cache_dir = str(tmp_path / "cache")
    for rows in ([], ROWS[:20], ROWS, ROWS):
        actual = count_tokens(documents(spark, rows), tokenizer, cache_dir).collect()
        expected = [
            (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
            for doc_id, text in rows
        ]
        assert Counter(map(tuple, actual)) == Counter(expected)
    assert read_cached_counts(spark, cache_dir, tokenizer).count() == len(
        {text or "" for _, text in ROWS}
    )
    assert len(list((tmp_path / "cache").glob("[0-9a-f]*"))) == 2


def test_count_cache_is_keyed_by_normalised_text_and_tokenizer(
    spark, tokenizer, tmp_path
):
    cache_df = spark.createDataFrame(
        [(tokenizer.digest, b"known", 777), ("other", b"new", 888)], CACHE_SCHEMA
    )
    cache_df.withColumn(
        "content_digest", unhex(sha2("content_digest", 256))
    ).write.parquet(f"{tmp_path}/old")
    counts_df = count_tokens(
        documents(spark, [(1, "  known "), (2, "new ")]), tokenizer, str(tmp_path), trim
    )
    assert sorted(counts_df.collect()) == [(1, 5, 777), (2, 3, 1)]


@pytest.mark.parametrize(
    ("count", "alphabet"),
    [(1, 1), (700, 1), (3, 2), (513, 300), (32_769, 70_000), (99_999, 9)],
)
def test_blocks_round_trip_and_compress_near_entropy_bound(count, alphabet):
    ids = np.random.default_rng(count).zipf(1.3, count) % alphabet
    counts = np.bincount(ids)
    table = rans.FrequencyTable.from_counts(counts)
    block = rans.encode_block(ids, table)
    assert np.array_equal(rans.decode_block(block, table), ids)
    assert len(block) < -np.log2(counts[ids] / count).sum() / 8 * 1.01 + count / 25 + 40


def test_decode_block_detects_corruption_and_wrong_frequency_table():
    ids = np.random.default_rng(0).integers(0, 500, 5000)
    table = rans.FrequencyTable.from_counts(np.bincount(ids))
    block = bytearray(rans.encode_block(ids, table))
    with pytest.raises(rans.CorruptBlock, match="another frequency table"):
        rans.decode_block(
            bytes(block), rans.FrequencyTable.from_counts(np.ones(500, int))
        )
    block[len(block) // 2] ^= 1
    with pytest.raises(rans.CorruptBlock, match="checksums"):
        rans.decode_block(bytes(block), table)


def test_archive_round_trips_ids_in_order_and_detects_corruption(
    spark, tokenizer, tmp_path
):
    archive_dir = tmp_path / "archive"
    write_token_archive(
        documents(spark, reversed(ROWS)), str(archive_dir), tokenizer, end_id=70_000
    )
    expected, start = [], 0
    for doc_id, text in sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0]):
        ids = [*reference_token_ids(text), 70_000]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    actual = read_token_archive(spark, str(archive_dir)).orderBy("start").collect()
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in actual] == expected

    files = sorted(archive_dir.glob("*.rans"))
    assert len(files) > 1 and {int(file.stem) for file in files} <= {
        row.start for row in actual
    }
    files[0].write_bytes(files[0].read_bytes()[:-9])
    (archive_dir / f".{files[0].name}.crc").unlink()
    with pytest.raises(Exception, match="CorruptBlock"):
        read_token_archive(spark, str(archive_dir)).collect()


def test_empty_input_produces_empty_archive(spark, tokenizer, tmp_path):
    write_token_archive(
        documents(spark, []), f"{tmp_path}/archive", tokenizer, end_id=0
    )
    assert read_token_archive(spark, f"{tmp_path}/archive").collect() == []
