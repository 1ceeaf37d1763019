"""Scan text for credentials using regex rules prefiltered by a trigram index.

The index is partitioned by document: each task indexes its texts one segment at a time, evaluates
each rule's trigram query, and runs the rule's regex only on the candidate texts. Adding a rule
therefore costs a few postings lookups rather than another pass over the corpus, and no text is
shuffled. A rule without required trigrams runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfshift.llm.spans import SPANS_TYPE, Span, spans_to_arrow
from shelfshift.llm.text import map_texts
from shelfshift.llm.trigrams import SEGMENT_TEXTS, TrigramIndex, trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost ``pattern`` matches whose ``group`` meets ``min_length``.

    Patterns are compiled with ``re.ASCII``. A span covers the whole match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    base: bool = False

    def find(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield Span(self.kind, *match.span(), self.base)


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, min_length=6, group=2, base=True),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretRule("hex", r"[0-9a-f]{24,}", base=True),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *(?:bearer|basic) +[\w.~+/-]{16,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Add a ``spans`` column of the matches in each full ``text``, ordered by start, then rule.

    Spans from different rules may overlap. Null or empty text has no spans. All rows are preserved,
    and duplicates get identical results. Empty input gives empty output. An existing ``spans``
    column is replaced.
    """
    rule_queries = [(rule, trigram_query(rule.pattern)) for rule in rules]

    def scan_batch(texts: list[str]) -> pa.Array:
        index = TrigramIndex(texts)
        matches = [[] for _ in texts]
        for rule, query in rule_queries:
            for text_idx in index.search(query):
                matches[text_idx] += rule.find(texts[text_idx])
        return spans_to_arrow(
            [sorted(spans, key=lambda span: span.start) for spans in matches]
        )

    return docs.withColumn(
        "spans", map_texts("text", scan_batch, SPANS_TYPE, max_rows=SEGMENT_TEXTS)
    )
