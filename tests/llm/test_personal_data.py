"""Tests for PII seed detection, context pattern bootstrapping and redaction. All data is synthetic."""

import hashlib
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.mentions import find_mentions, find_seed_spans
from tallyhouse.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact,
    learn_trusted_patterns,
)
from tests.llm.support import (
    as_multiset,
    make_document,
    make_data_dir,
    make_df,
    edge_case_documents,
    generate_text,
    make_df_with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + index % 2))
            for index, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def random_text(seed):
    rng = random.Random(seed)
    fragments = "a b.c @ @x.y . . - _ + +1 ( ) 0 7 25 256 0255 1.2 4111111111111111 555 😀 ٣".split() + [
        " ",
        " ",
        "\n",
    ]
    return "".join(rng.choices(fragments, k=rng.randint(0, 30)))


def corpus_with_contexts():
    """Build a corpus that needs two bootstrapping passes.

    The "call me on" context is learned from seed matches. The local numbers it matches then
    provide the evidence needed to learn the "pager" context.
    """
    texts = [
        f"{generate_text(n, 9)} call me on +1 202 555 01{n:02} {generate_text(-n, 9)}"
        for n in range(40)
    ]
    texts += [f"please call me on 555-02{n:02} tonight" for n in range(8)]
    texts += [f"pager: 555-02{n:02}" for n in range(8)] + [
        f"pager: +1 202 555 03{n:02}" for n in range(5)
    ]
    texts += [
        "pager: ZX-90817",
        "invoice 20240131 was paid",
        "released under version 2.0.",
    ]
    return [make_document(n, text) for n, text in enumerate(texts)]


def test_seed_spans_match_reference_patterns():
    actual = [list(find_seed_spans(random_text(seed))) for seed in range(8000)]
    assert actual == [reference_spans(random_text(seed)) for seed in range(8000)]
    assert {span[0] for spans in actual for span in spans} == REFERENCE_PATTERNS.keys()


def test_find_mentions_handles_long_repetitive_input():
    for unit in ("a", "1", "1 ", "1.", "a.", "+1", "a@", "1(", "-"):
        assert ("email", 200_000 * len(unit) + 1) in {
            span[:2] for span in find_mentions(unit * 200_000 + "\nx@example.org")
        }


def test_report_matches_reference_on_edge_cases(spark, tmp_path):
    rows = [
        *edge_case_documents(),
        *(make_document(n, random_text(n)) for n in range(400)),
    ]

    def expected_row(row):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    actual = queries.personal_data_spans(spark, make_data_dir(tmp_path, rows)).collect()
    assert as_multiset(
        (*row[:-1], re.sub(",?identifier:.*", "", row.spans)) for row in actual
    ) == as_multiset(map(expected_row, rows))


def test_bootstrapping_learns_new_patterns_across_passes(spark):
    rows = corpus_with_contexts()
    documents = make_df(spark, rows)
    pass_by_pattern = dict(
        learn_trusted_patterns(documents).select("pattern", "learned_in").collect()
    )
    assert pass_by_pattern == {"me on _": 1, "pager _": 2}

    def find_identifiers(config):
        spans = (
            find_personal_data(documents, config)
            .selectExpr("doc_id", "inline(spans)")
            .collect()
        )
        return {
            rows[span.doc_id]["text"][span.start : span.end]
            for span in spans
            if span.kind == "identifier"
        }

    local_numbers = {f"555-02{n:02}" for n in range(8)}
    assert find_identifiers(BootstrapConfig(passes=1)) == local_numbers
    assert find_identifiers(BootstrapConfig()) == local_numbers | {"ZX-90817"}


def test_redaction_changes_only_detected_spans(spark):
    pii_text = (
        "😀 jo.1@mail.example.com, 10.0.0.1 or +4222222222222 and 4111 1111 1111 1111."
    )
    masked_text = "😀 [EMAIL], [IP] or [PHONE] and [CARD]."
    redacted = redact(
        make_df_with_clashing_columns(
            spark, [*edge_case_documents(), make_document(1, pii_text)]
        )
    )
    expected = make_df_with_clashing_columns(
        spark, [*edge_case_documents(), make_document(1, masked_text)]
    )
    assert redacted.dtypes == expected.dtypes
    assert as_multiset(redacted.collect()) == as_multiset(expected.collect())
