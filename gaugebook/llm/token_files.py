"""Read and write a corpus as compressed token ids, sorted by ascending ``doc_id``.

A token folder holds one Parquet file per *shard*, a range of document ids. Each row is a block of whole documents:
``shard``, ``block`` (0-based), ``shard_start`` (token offset within the shard), ``n_tokens``, ``doc_ids``,
``doc_lengths`` and ``payload`` (the token ids in ``range_coder`` format). Parquet is only the container: Spark commits
its files safely on any storage system, and readers can list the documents without loading the payload.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugebook.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    split_batches,
)
from gaugebook.llm.documents import select_id_and_text
from gaugebook.llm.range_coder import CorruptBlockError, decode_block, encode_block
from gaugebook.llm.tokenizing import BATCH_BYTES, create_shared_encoder
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.ranking import sort_into_range_partitions
from gaugebook.operators.skew import LookupTable

TOKENS_PER_BLOCK = 2**22
BLOCK_SCHEMA = (
    "shard int, block int, shard_start bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_lengths array<bigint>, payload binary"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each document, append ``eos_id`` and write the result to ``folder``, which must not exist yet.

    A block holds at most ``tokens_per_block`` tokens, or a single longer document. Null or empty text encodes to just
    ``eos_id``. Null document ids sort first; rows with duplicate ids are all written, ordered by a hash of their text.
    Other columns are ignored, and empty input produces a folder with no blocks.
    """
    encoder = create_shared_encoder(docs.sparkSession, tokenizer_path)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_blocks = n_written = 0
        for batch in split_batches(batches, BATCH_BYTES):
            ids, offsets = encoder.get().encode(batch["text"], eos_id)
            lengths = np.diff(offsets)
            for doc_slice in slice_by_size(lengths, tokens_per_block):
                block = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
                list_offsets = np.array([0, doc_slice.stop - doc_slice.start])
                yield pa.record_batch(
                    {
                        "shard": batch["slice"][:1],
                        "block": pa.array([n_blocks], pa.int32()),
                        "shard_start": [n_written],
                        "n_tokens": [len(block)],
                        "doc_ids": to_list_array(
                            batch["doc_id"][doc_slice], list_offsets
                        ),
                        "doc_lengths": to_list_array(lengths[doc_slice], list_offsets),
                        "payload": [encode_block(block)],
                    }
                )
                n_blocks = n_blocks + 1
                n_written = n_written + len(block)

    sorted_docs = sort_into_range_partitions(
        select_id_and_text(docs).selectExpr("*", "xxhash64(text) AS tie"),
        ["doc_id", "tie"],
    )
    sorted_docs.drop("tie").mapInArrow(compress, BLOCK_SCHEMA).write.options(
        compression="none",
        **{"parquet.enable.dictionary": "false", "parquet.page.size.row.check.min": "1"}
    ).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder into ``doc_id``, ``start`` (token offset within the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, doc_lengths, payload in zip(
                *batch.columns, strict=True
            ):
                ids = decode_block(payload.as_py())
                offsets = lengths_to_offsets(doc_lengths.values.to_numpy())
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "The documents of a token block do not add up to its ids"
                    )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": doc_lengths.values,
                        "ids": to_binary_array(ids, offsets),
                    }
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    shard_offsets = aggregate(blocks, ["shard"], n="sum(n_tokens)").selectExpr(
        "shard", "sum(n) OVER (ORDER BY shard ROWS UNBOUNDED PRECEDING) - n AS n_before"
    )
    return (
        LookupTable(shard_offsets, ["shard"])
        .join(blocks)
        .selectExpr(
            "n_before + shard_start AS start", "doc_ids", "doc_lengths", "payload"
        )
        .mapInArrow(
            decompress, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )
