"""Write a corpus as compressed files of token ids, sorted by document id, and read them back.

Documents never span files, and all numbers are little-endian. The file layout is:

    header      "TOKR", version, vocabulary size, tokens per block, number of documents, number of blocks
    documents   per document: id, whether the id is non-null, number of tokens
    blocks      per block: compressed size, CRC-32 of the compressed bytes, CRC-32 of the ids as 32-bit integers
    checksum    CRC-32 of all the above
    payload     the blocks, each encoded independently by ``range_coder``; the last is padded with its final id
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from orderloom.llm import files
from orderloom.llm.arrays import lengths_to_offsets, to_binary
from orderloom.llm.range_coder import BLOCK_TOKENS, decode_blocks, encode_blocks
from orderloom.llm.tasks import SLICE_BYTES, map_batches, iter_text_slices
from orderloom.llm.tokenizing import TextEncoder, text_encoder
from orderloom.operators.ordered import with_preceding_sum
from orderloom.sources.scratch import materialize

# Roll over to a new file once the current one reaches this many tokens.
FILE_TOKENS = 1 << 23

_STORED_DOCS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_MAGIC, _VERSION = b"TOKR", 1
_HEADER = struct.Struct("<4sIIIQQ")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_BLOCK_DTYPE = np.dtype([("size", "<u4"), ("code_crc", "<u4"), ("ids_crc", "<u4")])
# Maximum number of blocks encoded or decoded in one vectorized batch.
_LANES = 2304


class CorruptFileError(ValueError):
    """Raised when a token file fails format or checksum validation."""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Write each row's token ids, followed by ``eos_id``, to the new directory ``path`` in ascending ``doc_id`` order.

    ``tokenizer_file`` is the local path of a ``tokenizers`` JSON file. Null text is treated as empty and stored as
    just ``eos_id``. Null ids sort first, and rows with duplicate ids are all written, in a deterministic order.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    output_dir = files.create_output_dir(docs.sparkSession, path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_json)
        for file_index, (documents, ids) in enumerate(
            _tokenize(batches, encoder, eos_id, file_tokens)
        ):
            name, stream = files.create_file(output_dir, file_index, ".tokr")
            with stream:
                stream.write(
                    pack_file(documents, ids, max(encoder.vocabulary, eos_id + 1))
                )
            yield pa.record_batch(
                {
                    "name": [name],
                    "n_documents": [len(documents)],
                    "n_tokens": [len(ids)],
                }
            )

    df = docs.select(col("doc_id").cast("bigint"), "text")
    # The hash lets a skewed id be split across partitions without using full texts as range boundaries.
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files.write_manifest(
        map_batches(
            sorted_df,
            write_partition,
            "name string, n_documents bigint, n_tokens bigint",
        ),
        str(path),
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, token_ids)`` for each stored document. A corrupt file fails the read.

    ``start`` is the document's token offset in the corpus, and ``token_ids`` holds little-endian 32-bit integers.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with files.open_file(entry["uri"]) as stream:
                documents, ids = unpack_file(stream.read())
            offsets = lengths_to_offsets(documents["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_binary(ids, offsets),
                }
            )

    manifest_df = materialize(
        with_preceding_sum(
            files.read_manifest(spark, path), "start", col("n_tokens"), ["name"]
        )
    )
    return map_batches(files.spread(manifest_df), read_partition, _STORED_DOCS_SCHEMA)


def pack_file(documents: np.ndarray, ids: np.ndarray, vocab_size: int) -> bytes:
    block_size = min(len(ids), BLOCK_TOKENS)
    blocks = np.pad(
        ids.astype("<u4", copy=False), (0, -len(ids) % block_size), mode="edge"
    ).reshape(-1, block_size)
    payloads = [
        payload
        for batch in _iter_block_batches(len(blocks))
        for payload in encode_blocks(blocks[batch], vocab_size)
    ]
    index = np.array(
        [
            (len(payload), zlib.crc32(payload), zlib.crc32(block))
            for payload, block in zip(payloads, blocks)
        ],
        _BLOCK_DTYPE,
    )
    metadata = _HEADER.pack(
        _MAGIC, _VERSION, vocab_size, block_size, len(documents), len(blocks)
    )
    metadata += documents.tobytes() + index.tobytes()
    return b"".join([metadata, _CHECKSUM.pack(zlib.crc32(metadata)), *payloads])


def unpack_file(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a token file, verify all its checksums, and return its document records and token ids."""
    if len(content) < _HEADER.size or _HEADER.unpack_from(content)[:2] != (
        _MAGIC,
        _VERSION,
    ):
        raise CorruptFileError("this is not a token file of a known version")
    vocab_size, block_size, n_documents, n_blocks = _HEADER.unpack_from(content)[2:]
    index_offset = _HEADER.size + n_documents * _DOCUMENT_DTYPE.itemsize
    metadata = content[: index_offset + n_blocks * _BLOCK_DTYPE.itemsize]
    if not content.startswith(_CHECKSUM.pack(zlib.crc32(metadata)), len(metadata)):
        raise CorruptFileError("the index is damaged")
    documents = np.frombuffer(metadata, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
    index = np.frombuffer(metadata, _BLOCK_DTYPE, n_blocks, index_offset)

    payloads = [
        content[start:stop]
        for start, stop in pairwise(
            len(metadata) + _CHECKSUM.size + lengths_to_offsets(index["size"])
        )
    ]
    _verify_checksums(payloads, index["code_crc"], "is damaged")
    blocks = np.empty((n_blocks, block_size), "<u4")
    for batch in _iter_block_batches(n_blocks):
        blocks[batch] = decode_blocks(payloads[batch], block_size, vocab_size)
    _verify_checksums(
        blocks, index["ids_crc"], "decodes to other ids than were written"
    )
    return documents, blocks.ravel()[: documents["n_tokens"].sum()]


def _tokenize(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    file_tokens: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize the batches and yield the document records and token ids for each output file."""
    documents, ids = bytearray(), bytearray()
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], min(SLICE_BYTES, file_tokens))
    ):
        encoded, counts = encoder.encode(rows["text"])
        columns = [rows["doc_id"].fill_null(0), rows["doc_id"].is_valid(), counts + 1]
        documents += np.rec.fromarrays(columns, _DOCUMENT_DTYPE).tobytes()
        ids += np.insert(encoded, np.cumsum(counts), eos_id).tobytes()
        if len(ids) >= encoded.itemsize * file_tokens:
            yield np.frombuffer(documents, _DOCUMENT_DTYPE), np.frombuffer(
                ids, np.uint32
            )
            documents, ids = bytearray(), bytearray()
    if documents:
        yield np.frombuffer(documents, _DOCUMENT_DTYPE), np.frombuffer(ids, np.uint32)


def _iter_block_batches(n_blocks: int) -> Iterator[slice]:
    offsets = (
        np.linspace(0, n_blocks, math.ceil(n_blocks / _LANES) + 1).round().astype(int)
    )
    return (slice(start, stop) for start, stop in pairwise(offsets))


def _verify_checksums(
    blocks: Iterable, checksums: np.ndarray, error_detail: str
) -> None:
    for block_index, (block, checksum) in enumerate(zip(blocks, checksums.tolist())):
        if zlib.crc32(block) != checksum:
            raise CorruptFileError(f"block {block_index} {error_detail}")
