"""Block storage for a corpus: each row holds several megabytes of dictionary-encoded documents.

Operators that need a corpus-wide lookup for every word run on blocks, so that each word is shuffled once per block
instead of once per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.llm.arrays import (
    EncodedTexts,
    bounded_batches,
    fingerprints,
    list_array,
)
from tallyhouse.llm.packing import (
    pack_batch,
    pack_numbers,
    unpack_batch,
    unpack_numbers,
)
from tallyhouse.llm.steps import limit_arrow_batch_size, materialise_bucketed

# Keep this small: readers and writers buffer by row count, and block rows are large.
BLOCKS_PER_FILE = 8

_WORD_SCHEMA = pa.schema({"word": pa.string()})
_PACKED_SCHEMA = (
    "words array<binary>, frequencies binary, ranks binary, lengths array<bigint>"
)


def store_blocks(
    rows: DataFrame, tokenise: Callable[[pa.Array], EncodedTexts], block_bytes: int
) -> DataFrame:
    """Tokenise the non-null `text` of `rows` and materialise it in blocks of about `block_bytes` of text.

    Documents never span blocks. Each output row has a unique `block` id, the documents' other columns in the `rows`
    array, and their word counts in `lengths`. Materialising keeps blocks stable across task retries, and bucketing by
    block id avoids shuffling them.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, block_bytes):
            yield _pack_block(
                tokenise(batch["text"].cast(pa.string())), batch.drop_columns("text")
            )

    schema = StructType.fromDDL(_PACKED_SCHEMA).add(
        "rows", ArrayType(rows.drop("text").schema)
    )
    blocks = rows.mapInArrow(pack_partition, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    with limit_arrow_batch_size(rows.sparkSession):
        return materialise_bucketed(blocks, "blocks", "block", BLOCKS_PER_FILE)


class Block:
    """Executor-side view of one row of a block table. Each method reads only the columns it needs."""

    def __init__(self, table: pa.Table | pa.RecordBatch, place: int = 0) -> None:
        self._cells = {name: table[name][place] for name in table.schema.names}

    @classmethod
    def each(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        return (
            cls(batch, row_index)
            for batch in batches
            for row_index in range(len(batch))
        )

    def number(self) -> int:
        return self._cells["block"].as_py()

    def rows(self) -> pa.Table:
        """Return all document columns except `text`."""
        return pa.Table.from_struct_array(self._cells["rows"].values)

    def lengths(self) -> np.ndarray:
        """Return the word count of each document."""
        return self._cells["lengths"].values.to_numpy()

    def words(self) -> pa.Array:
        """Return the distinct words, sorted by fingerprint."""
        return unpack_batch(self._cells["words"].as_py(), _WORD_SCHEMA)["word"]

    def codes(self) -> np.ndarray:
        """Return each token's index into `words`, in document order."""
        rank_to_code = _argsort_by_frequency(
            unpack_numbers(self._cells["frequencies"].as_py())
        )
        return rank_to_code[unpack_numbers(self._cells["ranks"].as_py(), np.int32)]


def _argsort_by_frequency(frequencies: np.ndarray) -> np.ndarray:
    return np.argsort(-frequencies, kind="stable").astype(np.int32)


def _pack_block(texts: EncodedTexts, metadata: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise a block to one row. Tokens are stored as frequency ranks because small integers compress best."""
    sort_order = np.argsort(fingerprints(texts.words))
    counts = np.zeros(len(sort_order), np.int64)
    np.add.at(counts, texts.codes, 1)
    frequencies = counts[sort_order]
    ranks = np.empty(len(sort_order), np.int32)
    ranks[sort_order[_argsort_by_frequency(frequencies)]] = np.arange(len(sort_order))
    return pa.record_batch(
        {
            "words": [
                pack_batch(
                    pa.record_batch([texts.words.take(sort_order)], schema=_WORD_SCHEMA)
                )
            ],
            "frequencies": [pack_numbers(frequencies)],
            "ranks": [pack_numbers(ranks[texts.codes])],
            "lengths": list_array(texts.lengths, [len(metadata)]),
            "rows": list_array(metadata.to_struct_array(), [len(metadata)]),
        }
    )
