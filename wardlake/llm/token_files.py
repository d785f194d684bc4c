"""Writing and reading a corpus as range-coded token ids.

A token store is a directory of Parquet files, one per shard, with one ``range_coder`` block per
row. Shards are range-partitioned by ascending ``doc_id``. Parquet is only the container: it
provides atomic writes that tolerate executor loss, and splittable reads on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from wardlake.llm.batches import Columns, list_array, map_batches, pieces, sanitize_text
from wardlake.llm.range_coder import CorruptBlockError, decode_block, encode_block
from wardlake.llm.tokenizing import TextEncoder
from wardlake.llm.words import lengths_to_offsets

TOKENS_PER_BLOCK = 3_500_000

_BLOCK_SCHEMA = (
    "offset long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
)
_WRITE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids in ``doc_id`` order.

    Whole documents are added to a block until it has at least ``block_ids`` ids, so a very long
    text produces a larger block. A null or empty text is stored as just ``end_id``. Rows with a
    duplicate ``doc_id`` are all stored, ordered by text, and null ids sort first. Other columns
    are ignored. Empty input produces a store with no blocks. ``path`` must not exist.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)
    vocab_size = max(encoder.vocabulary, end_id + 1)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for block in _blocks(
            _tokenize_batches(batches, encoder_bc.value, end_id), block_ids
        ):
            ids = block["ids"].flatten().to_numpy()
            yield {
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": list_array(block["doc_id"], [0, len(block)]),
                "lengths": [block["ids"].value_lengths().to_numpy().astype(np.int64)],
                "block": [encode_block(ids, vocab_size)],
            }
            offset += len(ids)

    sorted_docs = (
        docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    blocks = map_batches(sorted_docs, encode_partition, _BLOCK_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    blocks.write.options(**_WRITE_OPTIONS).parquet(path)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch):
            ids, offsets = encoder.encode(chunk["text"])
            terminated_ids = list_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": terminated_ids})


def _blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch tokenized documents into blocks, flushing each once it reaches ``block_ids`` ids."""
    pending, capacity = [], block_ids
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(int(np.searchsorted(end_offsets, capacity)) + 1, len(batch))
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            capacity = capacity - end_offsets[n_rows - 1]
            if capacity <= 0:
                yield pa.concat_batches(pending)
                pending, capacity = [], block_ids
    if pending:
        yield pa.concat_batches(pending)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset within the whole store. ``ids`` holds little-endian
    uint32 values, ready for ``numpy.frombuffer``. A corrupt block fails the read.
    """
    blocks = spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(path)
    # Collects only one row per task that wrote the store.
    shard_sizes = dict(sorted(blocks.groupBy("shard").sum("n_ids").collect()))
    shard_starts = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in batch.to_struct_array():
                ids = decode_block(row["block"].as_py()).astype("<u4")
                lengths = row["lengths"].values.to_numpy()
                offsets = lengths_to_offsets(lengths)
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "the documents' lengths don't add up to the block's"
                    )
                buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)]
                block_start = shard_starts[row["shard"].as_py()] + row["offset"].as_py()
                yield {
                    "doc_id": row["doc_ids"].values,
                    "start": block_start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ),
                }

    return map_batches(
        blocks, decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
