"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import functools
import os
import random

import numpy as np
import pyarrow as pa
import tokenizers

from kerbstone.llm.tokenizer import DEFAULT_VOCABULARY

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34",
    "one",
    "Ünïcödé   wide space 😀 emoji İ ß\u0085next 漢字",
    "nul\x00inside\x1fcontrols <|endoftext|> it's  two  spaces\n\nend. ",
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row doc key size spans score digest ids start length kept tokens words group piece offset count".split()


def generate_text(seed, n_words, syllables="ba de ki lo mu na pe ri so tu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text("long", 120_000)


def table(spark, columns, **column_types):
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    n_rows = len(next(iter(columns.values())))
    arrays = {
        name: pa.array(values, column_types.get(name, pa.string()))
        for name, values in columns.items()
    }
    extra_arrays = {
        name: pa.array(["extra"] * n_rows, pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(arrays | extra_arrays)).repartition(3)


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows."""
    rows = list(rows)
    return table(
        spark,
        {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]},
        doc_id=pa.int64(),
    )


def vocabulary_path(name=DEFAULT_VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _library():
    return tokenizers.Tokenizer.from_file(vocabulary_path())


def reference_token_ids(text):
    return _library().encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()
