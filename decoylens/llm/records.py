"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

Record layout (all numbers are little-endian)::

    uint64 length | uint32 checksum of length | payload | uint32 checksum of payload
    payload: int64 doc_id | uint8 has_id | uint8 bytes per token | tokens

Checksums are *masked* (rotated and offset) CRC-32 values, so data with embedded checksums cannot
be mistaken for a frame. Tokens use two bytes if the vocabulary fits, otherwise four.

A dataset is a directory containing ``records/`` and the Parquet table ``index/``. Each task attempt
writes its own file, and only committed attempts appear in the index, which is written last. Failed
and speculative tasks are therefore safe, as long as readers locate records through the index.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decoylens.errors import ConfigurationError
from decoylens.llm import arrays
from decoylens.llm.corpus import KEY_COLUMNS, row_key, materialize_step, text_or_empty
from decoylens.llm.tokenizing import Encoder
from decoylens.sources import filesystem
from decoylens.workspace import release

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_FORMAT = "<q?B"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# Conventional offset for CRC masking.
_MASK_DELTA = 0xA282EAD8

_ENCODE_CHUNK_BYTES = 6 << 20
_READ_CHUNK_BYTES = 4 << 20

_WRITE_RESULT_SCHEMA = (
    "doc_id long, file string, offset long, length long, start long, n_tokens long"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_records(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write one record per row, ordered by ``doc_id``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, needed only on the driver. ``path`` must be new
    and on storage that pyarrow can access: a shared mount, HDFS, S3 or GCS. Returns the index:
    ``doc_id``, ``file``, ``offset``, ``length``, ``start`` (global token offset) and ``n_tokens``.

    Null or empty text produces only ``end_id``, and long texts are not truncated. Null ids sort
    last. Rows with the same id, including exact duplicates, each get a record, ordered by text
    hash. Other columns are ignored; empty input produces an empty index and no record files.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, filesystem.join(path, "index")):
        raise ConfigurationError(f"{path} already holds token records.")
    folder = _records_folder(spark, path)
    filesystem.make_folder(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    write_partition = partial(_write_file, folder, tokenizer_broadcast, end_id)
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    write_results = (
        docs.select(F.col("doc_id").cast("long"), *row_key(), text)
        .repartitionByRange(*KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
        .mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
    )
    write_results = materialize_step(write_results, "written")

    # The global window sees only one row per write task. File names sort in range partition order.
    file_totals = write_results.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    token_offset = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    index = write_results.join(
        F.broadcast(file_totals.select("file", token_offset.alias("before"))), "file"
    )
    index = index.withColumn("start", F.col("start") + F.col("before")).select(
        *write_results.columns
    )
    index.write.parquet(filesystem.join(path, "index"))
    release(write_results)
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset's index of record locations."""
    return spark.read.schema(_WRITE_RESULT_SCHEMA).parquet(
        filesystem.join(path, "index")
    )


def read_token_records(
    spark: SparkSession, path: str, seed: int | None = None
) -> DataFrame:
    """Read all records through the index, shuffling them deterministically if ``seed`` is given.

    Returns ``doc_id``, ``start`` and ``ids``, the tokens as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(ids, "<u4")``). A corrupt record fails the job.
    """
    index = read_index(spark, path).select("file", "offset", "length", "start")
    if seed is None:
        chunk_id = F.floor(F.col("offset") / _READ_CHUNK_BYTES)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        index = index.repartition(n_partitions, "file", chunk_id).sortWithinPartitions(
            "start"
        )
    else:
        index = index.orderBy(F.xxhash64(F.lit(seed), "start"), "start")
    read_partition = partial(_read_records, _records_folder(spark, path))
    return index.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def frame_record(payload: bytes) -> bytes:
    """Frame a payload as a record with a length prefix and checksums."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    """Validate a record's length and both checksums, and return its payload."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if frame_record(payload) != record:
        raise ValueError(
            "A token record is damaged: its length or a checksum is wrong."
        )
    return payload


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    masked = ((checksum >> 15 | checksum << 17) + _MASK_DELTA) % 2**32
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _records_folder(spark: SparkSession, path: str) -> str:
    return filesystem.qualify_path(spark, filesystem.join(path, "records"))


def _open_filesystem(folder: str) -> fs.FileSystem:
    """Return a pyarrow filesystem rooted at the Hadoop URI ``folder``."""
    scheme, _, rest = folder.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    base_fs, base_path = fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
    return fs.SubTreeFileSystem(base_path, base_fs)


def _get_cached_encoder(shared: Broadcast) -> Encoder:
    """Return the worker's encoder, stored on the broadcast value to reuse its word cache across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    return shared.value["encoder"]


def _write_file(
    folder: str, shared: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filename = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.rec"
    file, n_bytes, n_tokens = None, 0, 0
    with ExitStack() as stack:
        for batch in arrays.chunks(batches, "text", _ENCODE_CHUNK_BYTES):
            if file is None:
                encoder = _get_cached_encoder(shared)
                width = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
                file = _open_filesystem(folder).open_output_stream(
                    filename, buffer_size=1 << 20
                )
                stack.enter_context(file)
            rows = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                tokens = ids.astype(f"<u{width}").tobytes() + end_id.to_bytes(
                    width, "little"
                )
                header = struct.pack(
                    _HEADER_FORMAT, doc_id or 0, doc_id is not None, width
                )
                record = frame_record(header + tokens)
                file.write(record)
                rows.append((n_bytes, len(record), n_tokens, len(ids) + 1))
                n_bytes, n_tokens = n_bytes + len(record), n_tokens + len(ids) + 1
            index_columns = dict(
                zip(["offset", "length", "start", "n_tokens"], map(list, zip(*rows)))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "file": [filename] * len(rows)}
                | index_columns
            )


def _read_records(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    storage = _open_filesystem(folder)
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})
    entries = (entry for batch in batches for entry in batch.to_pylist())
    rows, buffered_bytes = [], 0
    for filename, file_entries in groupby(entries, lambda entry: entry["file"]):
        with storage.open_input_file(filename) as file:
            for entry in file_entries:
                payload = unframe_record(file.read_at(entry["length"], entry["offset"]))
                doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
                ids = np.frombuffer(payload, f"<u{width}", offset=_HEADER_BYTES).astype(
                    "<u4"
                )
                rows.append((doc_id if has_id else None, entry["start"], ids.tobytes()))
                buffered_bytes += len(payload)
                if buffered_bytes > _READ_CHUNK_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)
