"""Per-text extraction for PII detection: validated entities, candidate identifiers and context patterns."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from tallyhouse.llm.text import STOP_WORDS

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"
# Every mention contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"
CONTEXT_CHARS = 48

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Seven or more digits with optional separators, or a token of six or more characters with a digit or an at sign.
_IDENTIFIER_PATTERN = re.compile(
    r"(?<![\w@.+-])(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,24}(?![\w@])|(?=[\w.+-]*?[0-9@])[\w@+][\w@.+-]{4,}\w)"
)
_CONTEXT_WORD_PATTERN = re.compile(r"\w+")
_FUNCTION_WORDS = frozenset(STOP_WORDS)


def find_seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for the leftmost matches of each kind that pass validation. Runs in linear time."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_mentions(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the seed spans, then any candidate identifier spans that do not overlap them."""
    seed_mask = bytearray(len(text))
    for kind, start, end in find_seed_spans(text):
        seed_mask[start:end] = b"\1" * (end - start)
        yield kind, start, end
    for match in _IDENTIFIER_PATTERN.finditer(text):
        if not any(seed_mask[match.start() : match.end()]):
            yield DISCOVERED_KIND, *match.span()


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's same-line context patterns, with `_` as its placeholder. Skip those with only stop words."""
    before = _CONTEXT_WORD_PATTERN.findall(
        text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2].lower()
    )
    after = _CONTEXT_WORD_PATTERN.findall(
        text[end : end + CONTEXT_CHARS].partition("\n")[0].lower()
    )
    windows = ((before[-1:], []), (before[-2:], []), (before[-1:], after[:1]))
    informative_windows = (
        (left, right)
        for left, right in windows
        if not _FUNCTION_WORDS.issuperset(left + right)
    )
    return sorted(
        {" ".join([*left, "_", *right]) for left, right in informative_windows}
    )


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Find emails by scanning outwards from `@`. Trying every local-part start would be quadratic in word length."""
    scan_pos = 0
    for domain_match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = scan_pos + len(
            text[scan_pos : domain_match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        scan_pos = domain_match.start()
        if start < scan_pos:
            scan_pos = domain_match.end()
            yield "email", start, scan_pos


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15
