"""Generate training examples for the PII tagger from an unlabelled corpus.

Corpus excerpts are labelled by the base rules. Those labels cannot cover formats the rules miss,
so synthetic addresses and numbers in such formats are inserted between words from the excerpts,
along with non-PII numbers as negative examples. Some values are placed side by side, as in a table
row, where the rules would match two numbers as one and miss both.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from random import Random

from shelfshift.llm.pii_rules import find_base_spans, luhn_sum
from shelfshift.llm.spans import Span

# Template placeholders: D is a digit, O an octet (0-255), W a word, T a top-level domain, H eight
# hexadecimal digits, and C the Luhn check digit of the preceding digits.
PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.W.T",
        "W.DD@WD.W.T",
        "W_WD@W-W.T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "WDD[at]W[.]T",
        "W {at} W.T",
        "W @ W.T",
    ),
    "ip": ("O.O.O.O", "O[.]O[.]O[.]O", "O.O.O[.]O", "O(dot)O(dot)O(dot)O"),
    "card": (
        "DDDDDDDDDDDDDDDC",
        "DDDD DDDD DDDD DDDC",
        "DDDD-DDDD-DDDD-DDDC",
        "DDDD.DDDD.DDDD.DDDC",
        "DDDD/DDDD/DDDD/DDDC",
    ),
    "phone": (
        "+D (DDD) DDD-DDDD",
        "+DD DD DDDD DDDD",
        "(DDD) DDD-DDDD",
        "DDD-DDD-DDDD",
        "DDD DDD DDDD",
        "DDD.DDD.DDDD",
        "(0DD) DDDDDDDD",
        "0D DD DD DD DD",
    ),
    None: (
        "DDDD-DD-DD",
        "DD.DD.DDDD",
        "D.D",
        "D.DD.D",
        "O",
        "DDDD",
        "DDDDDD",
        "$O,DDD.DD",
        "O DDD DDD DDD",
        "978-D-DD-DDDDDD-D",
        "DD:DD",
        "(DDDD)",
        "[O]",
        "@W",
        "W.T",
        'W = "HHH"',
    ),
}
_CONTEXT_WORDS = 3
_PAIRED_SHARE = 0.3
_LONG_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){8,}")


def _is_fully_labelled(text: str, spans: list[Span]) -> bool:
    """Return whether every long number is covered by a span.

    A number the rules rejected may be a false negative, or differ from a card number only in its
    check digit, which the tagger cannot verify. It must not be used as a negative example.
    """
    return all(
        any(span.start <= match.start() and match.end() <= span.end for span in spans)
        for match in _LONG_NUMBER.finditer(text)
    )


def split_into_excerpts(text: str, length: int) -> Iterator[tuple[str, bool]]:
    """Split a full text into excerpts, yielding each with whether it contains a base span.

    An excerpt is extended to at most twice ``length`` to avoid splitting a span.
    """
    span_mask, start = bytearray(len(text) + 1), 0
    for span in find_base_spans(text):
        span_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    while start < len(text):
        boundary = span_mask.find(0, min(start + length, len(text)), start + 2 * length)
        end = boundary if boundary >= 0 else start + 2 * length
        yield text[start:end], 1 in span_mask[start:end]
        start = end


def build_labelled_examples(
    excerpts: Sequence[str],
    num_synthetic: int,
    seed: int = 0,
    templates: Mapping = PII_TEMPLATES,
) -> list[tuple[str, list[Span]]]:
    """Label ``excerpts`` with base spans and add ``num_synthetic`` examples using their words."""
    rng = Random(seed)
    examples = [(excerpt, find_base_spans(excerpt)) for excerpt in excerpts]
    examples = [example for example in examples if _is_fully_labelled(*example)]
    context_words = [
        word for text, spans in examples if not spans for word in text.split()
    ]
    alpha_words = [word for word in context_words if word.isascii() and word.isalpha()]

    def sample_letters(min_length: int, max_length: int) -> str:
        return "".join(
            rng.choices(string.ascii_lowercase, k=rng.randint(min_length, max_length))
        )

    def sample_word(words: list[str]) -> str:
        return (
            rng.choice(words) if words and rng.random() < 0.7 else sample_letters(1, 9)
        )

    generators = {
        "D": lambda: rng.choice(string.digits),
        "O": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "W": lambda: sample_word(alpha_words),
        "T": lambda: rng.choice(("com", "org", "net", sample_letters(2, 3))),
        "H": lambda: f"{rng.getrandbits(32):08x}",
    }

    def generate_value(kind: str | None) -> str:
        value = re.sub(
            "[DOWTH]", lambda match: generators[match[0]](), rng.choice(templates[kind])
        )
        if kind == "card":
            return value[:-1] + str(-luhn_sum(re.sub(r"\D", "", value) + "0") % 10)
        return value

    for _ in range(num_synthetic):
        prefix, suffix = (
            " ".join(
                sample_word(context_words)
                for _ in range(rng.randint(0, _CONTEXT_WORDS))
            )
            for _ in range(2)
        )
        prefix += rng.choice((" ", " ", ": ", "\n", ", ", " <")) if prefix else ""
        suffix = (
            rng.choice((" ", " ", ". ", ", ", "\n", "! ", "> ")) + suffix
            if suffix
            else ""
        )
        kinds = rng.choices(list(templates), k=2 if rng.random() < _PAIRED_SHARE else 1)
        values, spans, start = list(map(generate_value, kinds)), [], len(prefix)
        for kind, value in zip(kinds, values):
            if kind:
                spans.append(Span(kind, start, start + len(value)))
            start += len(value) + 1
        examples.append((prefix + " ".join(values) + suffix, spans))
    return examples
