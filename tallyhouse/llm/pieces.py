"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

A chunk is a word with its leading whitespace markers. As long as no piece in the model spans a word and the next
marker, a text's token ids are the concatenation of its chunks' ids. Each distinct chunk in the corpus is therefore
tokenised once, and its ids are joined back to every occurrence.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    EncodedTexts,
    bounded_batches,
    list_array,
    lengths_to_offsets,
    slice_runs_by_size,
    run_sums,
    string_array,
    string_bytes,
)
from tallyhouse.llm.blocks import Block, store_blocks
from tallyhouse.llm.lookup import Lookup, run_lookup
from tallyhouse.llm.text import text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
BLOCK_BYTES = 16 << 20
# Blocks are processed in slices to limit the size of temporary arrays and of the batches sent to the JVM.
SLICE_BYTES = 1 << 20
SLICE_CHUNKS = 50_000

_CHUNK_SCHEMA = pa.schema({"chunk": pa.string()})
_IDS_SCHEMA = pa.schema({"ids": pa.list_(pa.int32())})


def read_model(model_path: str | None = None) -> bytes:
    """Read a SentencePiece model file, defaulting to `DEFAULT_MODEL` in the directory set by TOKENIZER_DIR."""
    return Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


def encode(
    documents: DataFrame,
    model_path: str | None = None,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's `doc_id` and the token `ids` that SentencePiece gives its full text, without BOS or EOS.

    With `round_trip`, `decoded` holds the text decoded from those ids. A null or empty text has no ids and decodes
    to the empty string. Each input row produces one output row, even if its id is null or duplicated. Other columns
    are ignored. Raises ValueError if the model normalises text or has pieces that can span two words.
    """
    model = read_model(model_path)
    _require_whitespace_split(SentencePieceProcessor(model_proto=model))
    blocks = store_blocks(
        documents.select("doc_id", text_or_empty()), _split_chunks, block_bytes
    )
    lookup = Lookup(
        _CHUNK_SCHEMA,
        _IDS_SCHEMA,
        lambda chunks: _encode_chunks(
            SentencePieceProcessor(model_proto=model), chunks
        ),
    )
    responses = run_lookup(
        blocks.select("block", "words"),
        lambda block: pa.record_batch({"chunk": block.words()}),
        lookup,
    )

    def encode_block(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = Block(block_table)
        ids = pa.chunked_array(
            _assemble_token_ids(
                lookup.read(block_responses)["ids"], block.codes(), block.lengths()
            )
        )
        encoded = block.rows().append_column("ids", ids)
        if not round_trip:
            return encoded
        processor = SentencePieceProcessor(model_proto=model)
        return encoded.append_column(
            "decoded",
            pa.chunked_array([_decode(processor, part) for part in ids.chunks]),
        )

    schema = StructType(documents.select("doc_id").schema.fields[:]).add(
        "ids", ArrayType(IntegerType())
    )
    cogrouped = (
        blocks.drop("words").groupBy("block").cogroup(responses.groupBy("asker"))
    )
    return cogrouped.applyInArrow(
        encode_block, schema.add("decoded", "string") if round_trip else schema
    )


def decode(ids: Column | str, model_path: str | None = None) -> Column:
    """Decode an array of token ids to text. Returns null for a null array."""
    model = read_model(model_path)

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode(processor, batch) for batch in batches)

    return decode_pieces(ids)


def get_text_pieces(processor: SentencePieceProcessor) -> list[str]:
    """Return the model's vocabulary, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return [
        processor.id_to_piece(i)
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    ]


def _require_whitespace_split(processor: SentencePieceProcessor) -> None:
    probe = " A  ﬁ\t\n é "
    if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
        raise ValueError(
            "The model must keep text as it is, and only put a marker before it"
        )
    if any(
        re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece)
        for piece in get_text_pieces(processor)
    ):
        raise ValueError("The model has pieces that reach across white space")


def _split_chunks(texts: pa.Array) -> EncodedTexts:
    batches = bounded_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
    chunks = EncodedTexts.joined(
        [EncodedTexts.of(*_split_at_markers(batch["text"])) for batch in batches]
    )
    pa.default_memory_pool().release_unused()
    return chunks


def _split_at_markers(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks and the chunk count per text. Markers become spaces; non-empty texts get a leading space."""
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, sizes = string_bytes(
        pc.binary_join_element_wise(
            prefix, pc.replace_substring(texts, SPACE_MARKER, " "), ""
        )
    )
    text_offsets = lengths_to_offsets(sizes)
    is_chunk_start = data == ord(" ")
    is_chunk_start[1:] &= data[:-1] != ord(" ")
    is_chunk_start[text_offsets[:-1][sizes > 0]] = True
    starts = np.flatnonzero(is_chunk_start)
    return string_array(data, np.diff(starts, append=len(data))), np.diff(
        np.searchsorted(starts, text_offsets)
    )


def _assemble_token_ids(
    chunk_ids: pa.Array, codes: np.ndarray, lengths: np.ndarray
) -> Iterator[pa.Array]:
    """Concatenate the chunks' token ids for each text in a block, yielding one slice of texts at a time."""
    offsets = lengths_to_offsets(lengths)
    for text_slice in slice_runs_by_size(lengths, SLICE_CHUNKS):
        token_ids = chunk_ids.take(
            codes[offsets[text_slice.start] : offsets[text_slice.stop]]
        )
        yield list_array(
            token_ids.flatten(),
            run_sums(token_ids.value_lengths().to_numpy(), lengths[text_slice]),
        )


def _encode_chunks(
    processor: SentencePieceProcessor, chunks: pa.RecordBatch
) -> pa.RecordBatch:
    """Tokenise each chunk without its first marker, which SentencePiece adds back.

    SentencePiece adds no marker to an empty string, so that case is mapped to the marker's id explicitly.
    """
    stripped = pc.utf8_slice_codeunits(chunks["chunk"], 1)
    marker_ids = [processor.piece_to_id(SPACE_MARKER)]
    batches = []
    for start in range(0, len(stripped), SLICE_CHUNKS):
        encoded = processor.encode(
            stripped[start : start + SLICE_CHUNKS].to_pylist(), num_threads=1
        )
        batches.append(
            pa.record_batch(
                [[ids or marker_ids for ids in encoded]], schema=_IDS_SCHEMA
            )
        )
    return pa.concat_batches(batches)


def _decode(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    texts = (
        processor.decode(row.values.to_numpy().tolist()) or "" if row.is_valid else None
        for row in ids
    )
    return pa.array(texts, pa.string())
