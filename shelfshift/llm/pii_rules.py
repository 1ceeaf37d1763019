"""Regex rules for standard PII formats, and validation for candidates in any format."""

from __future__ import annotations

import string

import regex

from shelfshift.llm.spans import Span

# The lookbehinds do not affect the results. They prevent a failed match from being retried at
# every character of the same run, which would take quadratic time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

# Prefilter: a pattern can only match if the text contains one of these characters.
_REQUIRED_CHARS = {
    "email": "@",
    "ip": string.digits,
    "card": string.digits,
    "phone": "+",
}
# Phone false positives: ISBNs, amounts with thousands separators and lists of small numbers.
_NON_PHONE_PATTERN = r"97[89](?:[ -]?[0-9]){10}|[1-9][0-9]{0,2}(?:[ .][0-9]{3})+|[1-9][0-9]?(?: [0-9]{1,2})+"
_OBFUSCATION_PATTERN = r"(?i) ?[\[({](at|dot|[@.])[\])}] ?| ?(@) ?"


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    values = [int(digit) for digit in reversed(digits)]
    return sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])


def is_valid(kind: str, candidate: str) -> bool:
    """Return whether ``candidate`` is valid for ``kind``, normalizing ``[at]``, ``(dot)``, etc."""
    symbols = {"at": "@", "dot": "."}
    normalized = regex.sub(
        _OBFUSCATION_PATTERN,
        lambda m: symbols.get(m[m.lastindex].lower(), m[m.lastindex]),
        candidate,
    )
    if kind in ("email", "ip") and not regex.fullmatch(PATTERNS[kind], normalized):
        return False
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in normalized.split(".")
        )
    if kind == "email":
        return True
    digits = regex.sub(r"[ ()+./-]", "", candidate)
    if kind == "card":
        return (
            bool(regex.fullmatch(r"[0-9]{13,19}", digits))
            and luhn_sum(digits) % 10 == 0
        )
    has_phone_format = digits != candidate and not regex.fullmatch(
        _NON_PHONE_PATTERN, candidate
    )
    return has_phone_format and bool(regex.fullmatch(r"[0-9]{9,15}", digits))


def find_base_spans(text: str) -> list[Span]:
    """Return leftmost non-overlapping matches per kind. Invalid ones are dropped, not retried."""
    return [
        Span(kind, *match.span(), base=True)
        for kind, pattern in PATTERNS.items()
        if any(character in text for character in _REQUIRED_CHARS[kind])
        for match in regex.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
