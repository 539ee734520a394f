"""Write and read a corpus as files of length-delimited token records with offset indexes.

A dataset has one ``file=<name>`` directory per pair of files, ``kind=records`` and ``kind=index``,
and names sort in id order. Files pass through Spark's text sink and source as small raw blocks,
with the sync marker as the line separator. No row ever holds a whole record file, and files are
splittable across readers. The sink commits a task's files together, so retries leave no duplicates.
See :mod:`prefspark.llm.record_format` for the binary layout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    crc32,
    isnotnull,
    length,
    lit,
    regexp_extract,
    xxhash64,
)

from prefspark.llm.arrays import iter_chunk_slices
from prefspark.llm.documents import valid_utf8_text
from prefspark.llm.encoding import CHUNK_BYTES, TOKEN_ID, TextEncoder
from prefspark.llm.record_format import (
    RECORDS_MAGIC,
    SYNC,
    iter_file_segments,
    encode_record,
    read_index_entries,
    scan_block,
)
from prefspark.llm.tasks import use_small_batches
from prefspark.operators.ordering import with_exclusive_prefix_sums
from prefspark.session import share
from prefspark.sources.scratch import eager_shuffle_cleanup, materialize

FILE_BYTES = 16 << 20
_RECORDS_PER_BATCH = 200
_PIECES_PER_BATCH = 4
_SYNC_DELIMITER_OPTIONS = {"lineSep": SYNC.decode("latin-1"), "encoding": "ISO-8859-1"}


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write a new dataset with one record per row: the full text's token ids followed by ``end_id``.

    Records are ordered by ``doc_id``, nulls first, with ties broken by text hash. A null or empty
    text produces only ``end_id``. Files roll over once they reach ``file_bytes``, always at a record
    boundary.
    """
    spark = docs.sparkSession
    encoder = share(spark, TextEncoder(tokenizer_path))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            encode_record(doc_id, np.append(ids, TOKEN_ID.type(end_id)))
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES)
            )
            for doc_id, ids in zip(
                rows["doc_id"].to_pylist(), encoder.value.encode(rows["text"])
            )
        )
        segments = iter_file_segments(records, file_bytes)
        partition_id = TaskContext.get().partitionId()
        while segment_batch := list(islice(segments, _PIECES_PER_BATCH)):
            file_numbers, kinds, offsets, bodies = zip(*segment_batch)
            names = [
                f"{partition_id:07d}-{file_number:05d}" for file_number in file_numbers
            ]
            yield pa.record_batch(
                {"file": names, "kind": kinds, "offset": offsets, "body": bodies}
            )

    texts = use_small_batches(docs).select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    ordered = texts.orderBy("doc_id", xxhash64("text"))
    encoded = ordered.mapInArrow(
        encode_partition, "file string, kind string, offset long, body binary"
    )
    lines = encoded.withColumn("body", col("body").cast("string")).sortWithinPartitions(
        "file", "kind", "offset"
    )
    with eager_shuffle_cleanup(spark):
        lines.drop("offset").write.partitionBy("file", "kind").options(
            **_SYNC_DELIMITER_OPTIONS
        ).text(path, compression="none")
    encoder.destroy()


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Read checksum-verified records: ``file``, ``offset``, ``doc_id`` and ``token_ids`` as little-endian uint32."""

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            segment
            for segment in _iter_file_contents(batches)
            if segment[1] != RECORDS_MAGIC
        )
        records = (
            (name, *record) for name, block in blocks for record in scan_block(block)
        )
        while batch := list(islice(records, _RECORDS_PER_BATCH)):
            names, offsets, doc_ids, tokens = zip(*batch)
            yield pa.record_batch(
                {
                    "file": names,
                    "offset": pa.array(offsets, pa.int64()),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "token_ids": [ids.astype(TOKEN_ID).tobytes() for ids in tokens],
                }
            )

    return _read_file_segments(spark, path, "records").mapInArrow(
        parse_records, "file string, offset long, doc_id long, token_ids binary"
    )


def read_offset_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``file``, ``offset`` and ``length`` using only the index files."""

    def parse_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in _iter_file_contents(batches):
            offsets, lengths = read_index_entries(content + SYNC).T
            yield pa.record_batch(
                {
                    "file": pa.repeat(name, len(offsets)),
                    "offset": offsets,
                    "length": lengths,
                }
            )

    return _read_file_segments(spark, path, "index").mapInArrow(
        parse_index, "file string, offset long, length long"
    )


def shuffled_read_order(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Return the read order for one training epoch: the offset index shuffled across all files using ``seed``."""
    return read_offset_index(spark, path).orderBy(xxhash64(lit(seed), "file", "offset"))


def token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the number of preceding tokens), ``n_tokens`` and ``ids_crc32`` per record.

    Fails if a record is corrupt or the records do not match the index.
    """
    records = read_token_records(spark, path).select(
        "file",
        "offset",
        "doc_id",
        (length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )
    index_check = assert_true(
        isnotnull("n_tokens") & isnotnull("length"),
        "The records and their index disagree",
    )
    indexed = records.join(
        read_offset_index(spark, path), ["file", "offset"], "full"
    ).filter(index_check.isNull())
    with_offsets = with_exclusive_prefix_sums(
        materialize(indexed), ["file", "offset"], {"start": col("n_tokens")}
    )
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def _read_file_segments(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read files of the given kind as one ``content`` row per segment, delimited by sync markers."""
    file_path = col("_metadata.file_path")
    pattern = rf"/file=([\d-]+)/kind={kind}/[^/]+$"
    segments = use_small_batches(
        spark.read.options(**_SYNC_DELIMITER_OPTIONS).text(
            path, recursiveFileLookup=True
        )
    )
    return segments.filter(file_path.rlike(pattern)).select(
        regexp_extract(file_path, pattern, 1).alias("file"),
        col("value").cast("binary").alias("content"),
    )


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for name, content in zip(*batch.columns):
            yield name.as_py(), content.as_py()
