"""Store a corpus as entropy-coded token ids, ordered by `doc_id`, and read it back in parallel.

An archive is a folder containing a `frequencies` table, shared by all blocks, and `.rans` files
named after the corpus offset of their first token. A file is a sequence of frames followed by a
newline. Each frame holds whole documents and can be decoded independently. Layout (little-endian):

    "RANS", u32 body size, u32 CRC-32 of the body
    body: u64 corpus offset, u32 document count, i64 doc_id[], u32 n_tokens[], u8 has_doc_id[], rANS block
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline

from kerbstone.filesystem import published
from kerbstone.llm.batches import to_binary_array, limit_batch_size, lengths_to_offsets
from kerbstone.llm.binary_files import FILES_SCHEMA, read_files, write_files
from kerbstone.llm.frames import lean_steps, share, texts
from kerbstone.llm.rans import CorruptBlock, FrequencyTable, decode_block, encode_block
from kerbstone.llm.tokenizer import Tokenizer
from kerbstone.parallelism import get_shuffle_partitions
from kerbstone.workspace import delete_materialized, materialize

_MAGIC = b"RANS"
_FRAME_HEADER_FORMAT = "<4sII"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER_FORMAT)
_BODY_HEADER_FORMAT = "<QI"
_BODY_HEADER_BYTES = struct.calcsize(_BODY_HEADER_FORMAT)
_FREQUENCIES_SCHEMA = "id bigint, frequency bigint"
# A run is a batch of consecutive documents; `position` is its token offset within its range partition.
_RUNS_SCHEMA = (
    "range bigint, position bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary, "
    "seen array<bigint>, counts array<bigint>"
)


def write_token_archive(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    file_bytes: int = 16 << 20,
) -> None:
    """Tokenize each full text, append `end_id`, and write the result as an archive in a new `folder`.

    Null text is treated as empty. Null `doc_id`s sort first, and rows with the same `doc_id` are all
    kept, ordered by text. Other columns are ignored. Empty input produces an archive with no `.rans`
    files. Each task buffers one file of about `file_bytes` in memory.
    """
    spark = docs.sparkSession
    tokenize = partial(_tokenize, tokenizer=share(spark, tokenizer), end_id=end_id)
    sorted_docs = (
        texts(docs)
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with lean_steps(spark), published(spark, folder) as staging_dir:
        # Materialize to pin the sampled range boundaries, which all token offsets depend on.
        runs = materialize(sorted_docs.mapInArrow(tokenize, _RUNS_SCHEMA), "token-runs")
        # Small enough to collect: one value per partition and one per vocabulary entry.
        partition_offsets = lengths_to_offsets(
            _sum_by_index(runs.select("range", "n_ids"))
        )
        table = FrequencyTable.from_counts(
            _sum_by_index(runs.select(inline(arrays_zip("seen", "counts"))))
        )

        broadcast_state = share(spark, (table, partition_offsets))
        files = runs.drop("seen", "counts").mapInArrow(
            partial(
                _build_archive_files, shared=broadcast_state, file_bytes=file_bytes
            ),
            FILES_SCHEMA,
        )
        write_files(files, staging_dir, "\n")
        frequencies = {
            "id": np.arange(len(table.frequencies)),
            "frequency": table.frequencies.astype(np.int64),
        }
        spark.createDataFrame(pa.table(frequencies), _FREQUENCIES_SCHEMA).write.parquet(
            f"{staging_dir}/frequencies"
        )
    delete_materialized(runs)


def read_token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for each document in an archive.

    `start` is the document's token offset in the corpus, and `ids` holds its token ids as
    little-endian unsigned 32-bit integers. A corrupt frame fails the job with `CorruptBlock`.
    """
    table = FrequencyTable(
        _sum_by_index(
            spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{folder}/frequencies")
        )
    )
    return read_files(spark, folder, "*.rans").mapInArrow(
        partial(_decode_documents, table=share(spark, table)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _sum_by_index(df: DataFrame) -> np.ndarray:
    """Sum the second column grouped by the first, and collect the sums into a dense array indexed by the first."""
    sums = df.toDF("index", "value").groupBy("index").sum("value").toArrow()
    indices, values = (column.to_numpy() for column in sums.columns)
    dense = np.zeros(indices.max(initial=-1) + 1, np.int64)
    dense[indices] = values
    return dense


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    position = 0
    for batch in limit_batch_size(batches, "text"):
        ids, offsets = tokenizer.value.encode(batch["text"], end_id)
        counts = np.bincount(ids)
        run = {
            "range": [TaskContext.get().partitionId()],
            "position": [position],
            "n_ids": [len(ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "lengths": [np.diff(offsets)],
            "ids": [ids.astype("<u2" if len(counts) <= 1 << 16 else "<u4").tobytes()],
            "seen": [np.flatnonzero(counts)],
            "counts": [counts[counts > 0]],
        }
        yield pa.record_batch(run)
        position += len(ids)


def _build_archive_files(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode each run as a frame and pack consecutive frames into files."""

    def build_file_batch() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "name": [f"{file_start:020d}.rans"],
                "content": [b"".join([*frames, b"\n"])],
            }
        )

    table, partition_offsets = shared.value
    frames, file_start, file_end = [], 0, 0
    for run in (run for batch in batches for run in batch.to_struct_array()):
        start = int(partition_offsets[run["range"].as_py()]) + run["position"].as_py()
        if frames and (start != file_end or sum(map(len, frames)) >= file_bytes):
            yield build_file_batch()
            frames = []
        file_start, file_end = file_start if frames else start, start + run[
            "n_ids"
        ].as_py()
        frames.append(_encode_frame(run, start, table))
    if frames:
        yield build_file_batch()


def _encode_frame(run: pa.StructScalar, start: int, table: FrequencyTable) -> bytes:
    doc_ids = run["doc_ids"].values
    packed_ids = run["ids"].as_buffer()
    body = b"".join(
        [
            struct.pack(_BODY_HEADER_FORMAT, start, len(doc_ids)),
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            run["lengths"].values.to_numpy().astype("<u4"),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            encode_block(
                np.frombuffer(
                    packed_ids, f"<u{packed_ids.size // run['n_ids'].as_py()}"
                ),
                table,
            ),
        ]
    )
    return struct.pack(_FRAME_HEADER_FORMAT, _MAGIC, len(body), zlib.crc32(body)) + body


def _decode_documents(
    files: Iterator[pa.RecordBatch], table: Broadcast
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in files for file in batch.to_struct_array()):
        for body in _iter_frame_bodies(
            file["path"].as_py(), memoryview(file["content"].as_buffer())
        ):
            start, n_docs = struct.unpack_from(_BODY_HEADER_FORMAT, body)
            doc_ids = np.frombuffer(body, "<i8", n_docs, _BODY_HEADER_BYTES).copy()
            offsets = lengths_to_offsets(
                np.frombuffer(body, "<u4", n_docs, _BODY_HEADER_BYTES + 8 * n_docs)
            )
            has_doc_id = np.frombuffer(
                body, np.bool_, n_docs, _BODY_HEADER_BYTES + 12 * n_docs
            )
            documents = {
                "doc_id": pa.array(doc_ids, mask=~has_doc_id),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    decode_block(body[_BODY_HEADER_BYTES + 13 * n_docs :], table.value),
                    offsets,
                ),
            }
            yield pa.record_batch(documents)


def _iter_frame_bodies(path: str, content: memoryview) -> Iterator[memoryview]:
    while len(content) >= _FRAME_HEADER_BYTES:
        magic, size, checksum = struct.unpack_from(_FRAME_HEADER_FORMAT, content)
        body = content[_FRAME_HEADER_BYTES : _FRAME_HEADER_BYTES + size]
        content = content[_FRAME_HEADER_BYTES + size :]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise CorruptBlock(f"a frame of {path} is damaged")
        yield body
    if bytes(content) != b"\n":
        raise CorruptBlock(f"{path} is cut off")
