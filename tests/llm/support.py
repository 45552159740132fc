"""Synthetic documents and helpers for the corpus operator tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CLASHING_NAMES = "row digest size block spans score random new_text taken class_id report found hash kept a.b".split()
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion wh sh".split(),
    "de": "sch ein ung keit ich ge be ver ü ö pf tz ach".split(),
    "es": "ción os as que ado ñ rr ll ue ja ó mente".split(),
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=80, lang="en"):
    """Generate deterministic pseudo-words from the syllables of a language."""
    rng = random.Random(f"{seed}/{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def edge_case_documents():
    """Return documents with nulls in every column, empty, blank, Unicode and long texts, and duplicate rows and IDs."""
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\n\x0b\x0c\r "),
        make_document(9004, "one"),
        make_document(
            9005, "  Ünï▁cöde\u00a0 ▁ 😀 中文\x00 İ\u2028ﬁ  ", lang=None, source=None
        ),
        make_document(None, generate_text("no id")),
        make_document(None, None, None, None),
        make_document(9006, generate_text("twice")),
        make_document(9006, generate_text("twice")),
        make_document(9006, generate_text("same id")),
        make_document(9007, generate_text("long", 30_000)),
        make_document(9008, "x" * 20_000),
    ]


def make_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def make_df_with_clashing_columns(spark, rows, schema=DOCUMENT_SCHEMA):
    extra_columns = dict.fromkeys(CLASHING_NAMES, "extra")
    extended_schema = pa.schema(
        [*schema, *((name, pa.string()) for name in extra_columns)]
    )
    return make_df(spark, [row | extra_columns for row in rows], extended_schema)


def make_data_dir(tmp_path, rows, table_name="documents", schema=DOCUMENT_SCHEMA):
    """Write `rows` to a Parquet table with extra clashing columns, and return the data folder."""
    arrow_table = pa.Table.from_pylist(list(rows), schema)
    for name in CLASHING_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.repeat("extra", len(arrow_table))
        )
    pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
    return str(tmp_path)


def as_multiset(rows):
    """Convert rows to a sorted list of tuples for order-independent comparison."""
    return sorted(
        (tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows),
        key=repr,
    )
