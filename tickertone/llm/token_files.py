"""Read and write compressed binary files of token ids, in document order.

The files are named ``tokens-00000000.bin``, ``tokens-00000001.bin`` and so on. Each file is a sequence of blocks,
and each block contains whole documents and can be decoded independently. All integers are little-endian:

=========  ====================================================================================================
header     ``TOK1``, then 32-bit integers: vocabulary size, document count, token count, the byte lengths of
           the next two sections, and the CRC-32 of the token ids as 32-bit integers
directory  zlib-compressed 64-bit integers: delta-encoded document ids, tokens per document, words per lane
code       each lane's 32-bit words from :mod:`tickertone.llm.range_coder`
trailer    the CRC-32 of all preceding sections, followed by a zero byte
=========  ====================================================================================================
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.batches import to_binary_array, lengths_to_offsets, slice_texts
from tickertone.llm.frame_files import read_files, write_frames
from tickertone.llm.range_coder import MAX_VOCABULARY, decode_ids, encode_ids
from tickertone.llm.staging import select_id_and_text
from tickertone.llm.tokenizing import TEXT_BYTES_PER_STEP, BroadcastTokenizer

_MAGIC = b"TOK1"
_HEADER_FORMAT = "<4s6I"
_TRAILER_FORMAT = "<Ix"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


class TokenBlock(NamedTuple):
    """A block's document ids, per-document token counts and concatenated token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


class _Header(NamedTuple):
    magic: bytes
    vocabulary: int
    documents: int
    id_count: int
    directory_bytes: int
    code_bytes: int
    ids_crc: int


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: BroadcastTokenizer,
    *,
    end_id: int,
    block_ids: int = 1 << 21,
    blocks_per_file: int = 8,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new folder in ``doc_id`` order.

    A block is flushed once it has at least ``block_ids`` tokens. Null or empty text produces only ``end_id``.
    Duplicate rows are preserved, and rows with the same ``doc_id`` are ordered by text.
    """
    vocab_size = max(tokenizer.vocabulary_size, end_id + 1)
    if end_id < 0 or vocab_size > MAX_VOCABULARY:
        raise ValueError(f"Ids must lie from 0 to {MAX_VOCABULARY - 1}")

    def flush_block(pending: list[TokenBlock]) -> pa.RecordBatch:
        block = TokenBlock(*map(np.concatenate, zip(*pending)))
        # Release memory left over from tokenization to make room for the range coder's buffers.
        pending.clear()
        pa.default_memory_pool().release_unused()
        return pa.record_batch({"frame": [pack_block(block, vocab_size)]})

    def tokenize_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for row_slice in slice_texts(
                batch["text"], min(TEXT_BYTES_PER_STEP, block_ids)
            ):
                ids, lengths = tokenizer.encoder().encode(batch["text"][row_slice])
                ids = np.insert(
                    ids.astype(np.min_scalar_type(vocab_size)),
                    np.cumsum(lengths),
                    end_id,
                )
                pending.append(
                    TokenBlock(
                        batch["doc_id"][row_slice].to_numpy().copy(), lengths + 1, ids
                    )
                )
                if sum(len(chunk.ids) for chunk in pending) >= block_ids:
                    yield flush_block(pending)
        if pending:
            yield flush_block(pending)

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_frames(
        sorted_docs.mapInArrow(tokenize_and_compress, "frame binary"),
        path,
        "tokens-{:08d}.bin",
        blocks_per_file,
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` and the token ``ids`` as little-endian 32-bit integers.

    ``start`` is the document's token offset across all files. A corrupt block fails the job.
    """

    @F.arrow_udf("long")
    def count_file_tokens(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                sum(header.id_count for header, _ in _iter_frames(file.as_py()))
                for file in contents
            ],
            pa.int64(),
        )

    files = read_files(spark, path, "tokens-*.bin")
    # Safe to collect: one count per file is comparable to the file listing Spark already keeps on the driver.
    token_counts = dict(
        sorted(files.select("path", count_file_tokens("content")).collect())
    )
    file_offsets = spark.sparkContext.broadcast(
        dict(zip(token_counts, accumulate(token_counts.values(), initial=0)))
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                start = file_offsets.value[file_path]
                for block in unpack_blocks(content.as_py()):
                    offsets = lengths_to_offsets(block.lengths)
                    ids = to_binary_array(block.ids, 4 * offsets).cast(pa.binary())
                    yield pa.record_batch(
                        {
                            "doc_id": block.doc_ids,
                            "start": start + offsets[:-1],
                            "ids": ids,
                        }
                    )
                    start += len(block.ids)

    return files.mapInArrow(decompress, "doc_id long, start long, ids binary")


def pack_block(block: TokenBlock, vocab_size: int) -> bytes:
    """Serialize a block to its on-disk format."""
    words, words_per_lane = encode_ids(block.ids, vocab_size)
    entries = np.concatenate(
        [np.diff(block.doc_ids, prepend=0), block.lengths, words_per_lane]
    )
    directory = zlib.compress(entries.astype("<i8"))
    sizes = (len(block.doc_ids), len(block.ids), len(directory), words.nbytes)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, vocab_size, *sizes, zlib.crc32(block.ids.astype("<u4"))
    )
    content = header + directory + words.tobytes()
    return content + _pack_trailer(content)


def unpack_blocks(content: bytes) -> Iterator[TokenBlock]:
    """Decode the blocks in a file, verifying their checksums."""
    for header, body in _iter_frames(content):
        entries = np.frombuffer(zlib.decompress(body[: header.directory_bytes]), "<i8")
        doc_id_deltas, lengths, words_per_lane = np.split(
            entries, [header.documents, 2 * header.documents]
        )
        words = np.frombuffer(body[header.directory_bytes :], "<u4")
        ids = decode_ids(words, words_per_lane, header.id_count, header.vocabulary)
        if zlib.crc32(ids) != header.ids_crc:
            raise ValueError(
                "A token block does not decode to the ids that were written"
            )
        yield TokenBlock(np.cumsum(doc_id_deltas), lengths, ids)


def _pack_trailer(content: bytes | memoryview) -> bytes:
    return struct.pack(_TRAILER_FORMAT, zlib.crc32(content))


def _iter_frames(content: bytes) -> Iterator[tuple[_Header, memoryview]]:
    remaining = memoryview(content)
    while remaining:
        corruption_error = ValueError(
            f"The token block at byte {len(content) - len(remaining)} is damaged"
        )
        if len(remaining) < _HEADER_BYTES:
            raise corruption_error
        header = _Header(*struct.unpack_from(_HEADER_FORMAT, remaining))
        end = _HEADER_BYTES + header.directory_bytes + header.code_bytes
        if header.magic != _MAGIC or remaining[
            end : end + _TRAILER_BYTES
        ] != _pack_trailer(remaining[:end]):
            raise corruption_error
        yield header, remaining[_HEADER_BYTES:end]
        remaining = remaining[end + _TRAILER_BYTES :]
