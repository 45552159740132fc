"""Tests that encoding via the lookup table of distinct chunks matches the SentencePiece library exactly."""

import hashlib
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import blocks, lookup, pieces, queries
from tests.llm.support import (
    as_multiset,
    make_document,
    make_data_dir,
    make_df,
    edge_case_documents,
    generate_text,
)
from tests.support import executed_plan


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=pieces.read_model())


def random_documents(count):
    """Generate documents with many spaces, word-boundary markers, control tokens and byte-fallback characters."""
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        " " * 19,
        "▁",
        "\n",
        "\t",
        "the",
        "a",
        "é",
        "<s>",
        "<0x41>",
        "🦜",
        "\ufffd",
        "12",
        ".",
        "\r",
    ]
    return [
        make_document(n, "".join(rng.choices(fragments, k=rng.randint(0, 25))))
        for n in range(count)
    ]


def test_digests_match_sentencepiece_on_edge_cases(spark, tmp_path, library):
    rows = [*edge_case_documents(), *random_documents(300)]

    def expected_row(row):
        ids = library.encode(row["text"] or "")
        texts = (",".join(map(str, ids)), library.decode(ids) or "")
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert as_multiset(
        queries.piece_round_trip(spark, make_data_dir(tmp_path, rows)).collect()
    ) == as_multiset(map(expected_row, rows))


def test_encoding_matches_sentencepiece_with_small_blocks_and_low_fan_out(
    spark, library, monkeypatch
):
    monkeypatch.setattr(lookup, "FAN_OUT_BITS", 2)
    rows = [*random_documents(60), *(make_document(100 + n, "") for n in range(20))]
    encoded = pieces.encode(make_df(spark, rows), block_bytes=1000)
    assert as_multiset(encoded.collect()) == as_multiset(
        (row["doc_id"], library.encode(row["text"])) for row in rows
    )


def test_decoding_restores_original_text(spark):
    rows = [
        make_document(1, generate_text(1)),
        make_document(2, "  two\n lines "),
        make_document(3, ""),
    ]
    decoded = pieces.encode(make_df(spark, rows)).select("doc_id", pieces.decode("ids"))
    assert dict(decoded.collect()) == {row["doc_id"]: row["text"] for row in rows}
    assert (
        spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
        .select(pieces.decode("ids"))
        .first()[0]
        is None
    )


def test_only_distinct_chunks_and_their_ids_are_shuffled(spark):
    plan = executed_plan(
        pieces.encode(make_df(spark, [make_document(1, generate_text(1))]))
    ).partition("== Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(block" not in plan


def test_rejects_model_that_normalizes_text(spark, monkeypatch):
    monkeypatch.setattr(
        SentencePieceProcessor, "normalize", lambda _, text: text.lower()
    )
    with pytest.raises(ValueError, match="keep text as it is"):
        pieces.encode(make_df(spark, []))


def test_workers_receive_bounded_arrow_batches(spark, library, monkeypatch):
    def check_and_concat_batches(batches, text_bytes):
        received = list(batches)
        if any(batch.nbytes > 2 << 20 for batch in received):
            raise MemoryError("A batch is too large")
        return [pa.concat_batches(received)]

    monkeypatch.setattr(blocks, "bounded_batches", check_and_concat_batches)
    numbers = spark.range(500, numPartitions=1)
    documents = numbers.selectExpr(
        "id AS doc_id", "repeat('lighthouse' || id || ' ', 600) AS text"
    )
    actual = dict(pieces.encode(documents).where("doc_id % 100 = 99").collect())
    assert actual == {
        doc_id: library.encode(f"lighthouse{doc_id} " * 600)
        for doc_id in range(99, 500, 100)
    }
