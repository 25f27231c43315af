"""Parallel reads and writes of a tokenized corpus, stored as a folder of binary shards in document order.

Each task attempt writes to unique file names, and the manifest lists only the files of the attempts that Spark
accepted. Lost executors and speculative tasks can therefore leave orphan files, but cannot corrupt the corpus. Tasks
access the folder through ``pyarrow.fs``, so it can be on a mounted share, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from brookmill.llm.shard_file import ShardReader, ShardWriter
from brookmill.llm.tokenization import TOKEN_ID_DTYPE, TextEncoder
from brookmill.llm.words import WorkerCachedModel, pack_record_groups, chunk_by_size
from brookmill.operators.ordering import running_sum
from brookmill.session import materialize, get_shuffle_partitions
from brookmill.storage import Location

_MANIFEST = "manifest"
_SHARD_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
_IDS_PER_BATCH = 1 << 20


def write_token_shards(
    documents: DataFrame, encoder: TextEncoder, folder: str, shard_tokens: int = 1 << 27
) -> None:
    """Tokenize documents and write them to ``folder`` by ascending ``doc_id``. Fail if it already contains a corpus.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents are never split. A null
    or empty text is encoded as just the end id. Null ids sort first, ties are broken by a hash of the text, duplicate
    rows are all written, other columns are ignored, and empty input produces an empty manifest.
    """
    target = Location(documents.sparkSession, folder).make_folder()
    if (target / _MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds token shards")
    cached_encoder = WorkerCachedModel(encoder)
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        encoded_docs = cached_encoder.get().encode_documents(batches)
        for shard_index, first_document in enumerate(encoded_docs):
            name = f"tokens-{TaskContext.get().partitionId():07d}-{shard_index:07d}-{uuid.uuid4().hex}.s8b"
            with fs.open_output_stream(f"{root}/{name}") as stream:
                shard = ShardWriter(stream)
                shard.add(*first_document)
                while shard.n_tokens < shard_tokens and (
                    document := next(encoded_docs, None)
                ):
                    shard.add(*document)
                shard.finish()
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_documents": [shard.n_documents],
                    "n_tokens": [shard.n_tokens],
                }
            )

    # Text is smaller than its token ids, so the only shuffle of the corpus happens before tokenization.
    shards = materialize(
        _sort_documents(documents).mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    manifest = running_sum(shards, "n_tokens", ["file"], into="end")
    manifest = manifest.withColumn("start", col("end") - col("n_tokens")).drop("end")
    manifest.hint("rebalance").write.parquet((target / _MANIFEST).path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``file``, ``n_documents``, ``n_tokens`` and ``start`` (its token offset in the corpus)."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/{_MANIFEST}"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    The token ids are little-endian unsigned 32-bit integers.
    """
    uri = Location(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_document_batches(ShardReader(file), entry["start"])

    shards = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _sort_documents(documents: DataFrame) -> DataFrame:
    # The last two keys let a skewed id span several tasks, and keep full texts out of the sampled range bounds.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_docs = documents.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    keyed_docs = keyed_docs.withColumn("origin", spark_partition_id())
    return (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _read_document_batches(
    shard: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    offsets = shard.bounds[:-1] + shard_start
    lengths = np.diff(shard.bounds)
    for start, end in chunk_by_size(lengths, _IDS_PER_BATCH):
        ids = shard.read(shard.bounds[start], shard.bounds[end]).astype(TOKEN_ID_DTYPE)
        columns = [shard.doc_ids[start:end], offsets[start:end], lengths[start:end]]
        packed_ids = pack_record_groups(ids, lengths[start:end]).cast(pa.binary())
        yield pa.record_batch(
            [*columns, packed_ids], names=["doc_id", "start", "n_tokens", "ids"]
        )
