"""Test the corpus queries and the pipeline on the sample tables and on synthetic cases."""

import hashlib
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbstone.catalog import get_reference_sql
from kerbstone.llm import queries
from kerbstone.llm.quality import fit_log_ratios, evaluate_quality
from kerbstone.llm.tables import read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)


@pytest.fixture(scope="module")
def sample(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def write_corpus(data_dir, rows, benchmark_texts):
    texts = [text for _, text in rows]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [None if i % 4 == 3 else "aa" for i in range(len(texts))], pa.string()
        ),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.nulls(len(texts), pa.int64()),
        "spans": pa.nulls(len(texts), pa.int64()),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_archive_pages_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(get_reference_sql(queries.archive_pages)).fetchall()
    assert sorted(queries.archive_pages(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_base_secret_spans_match_regex_reference(spark, sample_dir, sample):
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", r"(AKIA[A-Z0-9]+)", 20),
        ("hex", r"([0-9a-f]+)", 24),
    ]
    actual = queries.secret_spans(spark, sample_dir).collect()
    assert len(actual) == len(sample) and any(row.n_assign for row in actual)
    for row in actual:
        text = sample[row.doc_id]["text"]
        spans = [
            (kind, *m.span())
            for kind, p, min_len in patterns
            for m in re.finditer(p, text)
            if len(m[1]) >= min_len
        ]
        formatted_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        ]
        assert row.base_sha256 == sha256(formatted_spans) and set(
            formatted_spans
        ) <= set(row.spans.split(","))
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind, _, _ in patterns
        ]


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake test credentials.
    expected = {
        f'😀 token = "{"0a" * 12}"': ["assign:2:35", "hex:11:35"],
        f"{'0a' * 12}pi_Key:AKIA{'X' * 16}": [
            "hex:0:24",
            "assign:23:51",
            "access:31:51",
        ],
        "password=short secret:enough": ["assign:15:28"],
        None: [],
    }
    docs = spark.createDataFrame(
        list(enumerate(expected)), "doc_id bigint, text string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = [
        (row.spans, row.base_sha256)
        for row in sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    ]
    assert actual == [(",".join(spans), sha256(spans)) for spans in expected.values()]


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample):
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id for row in predictions if row.held_out} == {
        n for n in sample if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert (
        np.mean(
            [
                row.lang_pred == sample[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert len(predictions) == len(sample) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_predicts_held_out_quality_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    scored_df = evaluate_quality(
        docs, fit_log_ratios(docs, labels.filter("quality = 1 AND doc_id % 3 != 0"))
    )
    held_out = (
        scored_df.filter("NOT base_failed")
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert {(row.quality, row.kept) for row in held_out} == {(0, False), (1, True)}


def test_token_queries_match_reference_tokenizer(spark, sample_dir, sample):
    ids_by_doc = {
        doc_id: reference_token_ids(row["text"])
        for doc_id, row in sorted(sample.items())
    }
    counts = [
        (n, len(sample[n]["text"].encode()), len(ids), len(ids) > 1024)
        for n, ids in ids_by_doc.items()
    ]
    assert sorted(queries.document_token_counts(spark, sample_dir).collect()) == counts

    offsets = np.cumsum([0, *(len(ids) + 1 for ids in ids_by_doc.values())])
    archived = [
        (n, start, len(ids) + 1, crc32([*ids, 0]))
        for (n, ids), start in zip(ids_by_doc.items(), offsets)
    ]
    assert sorted(queries.archive_token_ids(spark, sample_dir).collect()) == archived

    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        row.ids_crc32
        == crc32([*ids_by_doc[row.doc_id], 1][row.start : row.start + row.length])
        for row in pieces
    )
    assert (
        offsets[-1]
        == sum(row.length for row in pieces)
        > 0.99 * 2048 * len({row.sequence_id for row in pieces})
    )


def test_base_license_notices_and_benchmark_overlap_match_python_reference(
    spark, sample_dir, sample
):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl"}
    phrases["all", "rights", "reserved"] = "reserved"
    for row in queries.license_notices(spark, sample_dir).collect():
        tokens = words(sample[row.doc_id]["text"])
        matches = {
            i: label
            for i in range(len(tokens))
            for p, label in phrases.items()
            if tuple(tokens[i : i + len(p)]) == p
        }
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:6] == (
            len(tokens),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )

    items_by_ngram = defaultdict(set)
    for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist():
        for ngram in zip(*(words(item["text"])[offset:] for offset in range(10))):
            items_by_ngram[ngram].add(str(item["item_id"]))
    for row in queries.benchmark_overlap(spark, sample_dir).collect():
        tokens = words(sample[row.doc_id]["text"])
        hits = {
            i: items
            for i in range(len(tokens))
            if (items := items_by_ngram.get(tuple(tokens[i : i + 10])))
        }
        items, n_hit = sorted(set().union(*hits.values())), len(
            {i + offset for i in hits for offset in range(10)}
        )
        assert row[1:] == (len(tokens), n_hit, len(items), sha256(items), n_hit > 0)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [generate_text(seed, 300 * seed + 80) for seed in range(6)] + [LONG_TEXT]
    benchmark_text = generate_text("item", 20)
    # This is a fake test password.
    with_secret = f"{generate_text('secret', 60)} password = swordfish42 end"
    dropped = [
        clean[0],
        clean[1].replace(" ", " new ", 3),
        f"{generate_text('leak', 90)} {benchmark_text}",
        *EDGE_CASE_TEXTS[:4],
    ]
    rows = [
        *enumerate([*clean, with_secret, *dropped]),
        (2, clean[2]),
        (None, generate_text("no id", 50)),
    ]
    pieces = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, [benchmark_text, None])
    )

    ids_by_doc = defaultdict(list)
    for piece in pieces.orderBy("doc_id", "start").collect():
        ids_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    expected_docs = [
        *enumerate([*clean, with_secret.replace("swordfish42", "[REDACTED]")]),
        rows[-1],
    ]
    assert ids_by_doc == {
        doc_id: [*reference_token_ids(text), 1] for doc_id, text in expected_docs
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
