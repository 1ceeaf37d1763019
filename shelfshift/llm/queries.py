"""Reports that run each operator with production settings on a folder of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``pages`` has ``page_id`` and
``url``. Reports contain counts and digests instead of raw text so that runs can be compared. This
module also defines the steps shared with ``corpus_pipeline``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    explode,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from shelfshift.llm import mixing, urls, whitening
from shelfshift.llm.fingerprints import OnePermutationMinHash
from shelfshift.llm.jaccard_join import jaccard_groups
from shelfshift.llm.language import fit_language_model, identify_language
from shelfshift.llm.lines import drop_common_lines
from shelfshift.llm.near_duplicates import near_duplicate_groups
from shelfshift.llm.packing import pack_pieces
from shelfshift.llm.pii import find_pii, fit_pii_tagger
from shelfshift.llm.pii_rules import KINDS
from shelfshift.llm.repetition import judge_repetition
from shelfshift.llm.secret_scan import BASE_RULES, find_secrets
from shelfshift.llm.successors import with_next_row
from shelfshift.llm.text import null_to_empty
from shelfshift.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from shelfshift.session import scratch_table
from shelfshift.sources.tables import escaped_table_path

Folder = str | os.PathLike

MINHASH = OnePermutationMinHash()

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

WHITENED_COMPONENTS = 32

# Each rule is (action, host, path).
SITE_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)
# Adult content, gambling, pill sales, spam, advertising and pages without prose.
BLOCKED_PATTERNS = (
    "^adult^",
    "^porn^",
    "^xxx^",
    "^casino^",
    "^bets^",
    "^poker^",
    "^cheap^*pills^",
    "^viagra^",
    "^spam^",
    "^ads^",
    "^adserver^",
    "/wp-login.php^",
    "/cart/*^add^",
)


def read(spark: SparkSession, folder: Folder, table: str) -> DataFrame:
    return spark.read.parquet(escaped_table_path(folder, table))


def fit_source_mix(docs: DataFrame) -> tuple[DataFrame, mixing.Mixture]:
    """Return document word counts and a mixture fitted to ``SOURCE_WEIGHTS`` and ``MIX_SHARE``."""
    sizes_df = scratch_table(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    weights_df = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(sizes_df), SOURCE_WEIGHTS
    )
    targets = mixing.compute_capped_targets(weights_df, MIX_SHARE, MAX_COPIES)
    return sizes_df, mixing.fit_mixture(sizes_df, targets, MAX_COPIES)


def build_sequence_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence and add a CRC-32 of each piece's IDs."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        by_word=True,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def language_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict each document's language. The 25% flagged ``held_out`` are excluded from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, folder, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions_df = identify_language(docs.select("doc_id", "held_out", "text"), model)
    return predictions_df.drop("text")


def fingerprinted_neighbours(docs: DataFrame) -> DataFrame:
    """Pair consecutive documents as ``row`` and ``next`` structs of ID, text and fingerprint."""
    texts_df = docs.select("doc_id", null_to_empty("text").alias("text"))
    return with_next_row(
        texts_df.withColumn("fingerprint", MINHASH.fingerprint("text"))
    )


def revision_report(neighbours: DataFrame) -> DataFrame:
    """Compare each :func:`fingerprinted_neighbours` row to its ``edited`` text and the next row."""
    revised_df = neighbours.withColumn(
        "edited_fingerprint", MINHASH.fingerprint("edited")
    )
    return revised_df.select(
        "row.doc_id",
        length("row.text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "row.fingerprint",
        "edited_fingerprint",
        MINHASH.likeness("row.fingerprint", "edited_fingerprint").alias("near_edited"),
        MINHASH.likeness("row.fingerprint", "next.fingerprint").alias("near_next"),
    )


def source_mix_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report each document's size, its source's size and target, and its sampled word count."""
    sizes_df, mixture = fit_source_mix(read(spark, folder, "documents"))
    return mixture.plan(sizes_df).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def _span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    return spans_df.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the base spans."""
    docs = read(spark, folder, "documents")
    return _span_report(find_pii(docs, fit_pii_tagger(docs)), KINDS)


def secret_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report all credential spans per document, with counts and a digest of the base spans."""
    spans_df = find_secrets(read(spark, folder, "documents"))
    return _span_report(spans_df, [rule.kind for rule in BASE_RULES])


def near_duplicate_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that stays."""
    return near_duplicate_groups(read(spark, folder, "documents"))


def repetition_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report each document's word and repetition counts and its repetition filter results."""
    return judge_repetition(
        read(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packing_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the sequence and offset assigned to each document piece."""
    pieces = build_sequence_pieces(read(spark, folder, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def url_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report each page's verdict and the site ``rule`` or fallback ``pattern`` that decided it."""
    sites = spark.range(1).select(explode(lit([list(rule) for rule in SITE_RULES])))
    sites = sites.selectExpr("col[0] AS action", "col[1] AS host", "col[2] AS path")
    patterns = spark.range(1).select(
        lit(urls.BLOCK).alias("action"),
        explode(lit(list(BLOCKED_PATTERNS))).alias("pattern"),
    )
    rules = urls.build_site_rules(sites).union(urls.build_pattern_rules(patterns))
    return urls.classify_urls(
        read(spark, folder, "pages").select("page_id", "url"), rules
    ).select(
        "page_id",
        "host",
        "path",
        when(col("rule_kind") == urls.SITE, col("rule")).alias("rule"),
        "verdict",
        when(col("rule_kind") == urls.PATTERN, col("rule")).alias("pattern"),
    )


def common_line_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the number of common lines dropped per document and a digest of the remaining text."""
    cleaned_df = drop_common_lines(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    digest = sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def jaccard_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report each document's group at a Jaccard threshold of 0.85 over four-word shingles."""
    return jaccard_groups(read(spark, folder, "documents"))


def whitening_report(
    vectors: DataFrame, num_components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Whiten integer-quantised embeddings, returning a row per ``vec_id`` and leading component.

    ``explained`` is the component's explained variance ratio. ``identity_error`` measures how far
    the covariance of all ``whitened`` values is from the identity matrix. ``deviation`` is the
    exact squared distance between ``n`` times the vector and the sum of all ``n`` vectors, or null
    on 64-bit overflow.
    """
    vectors = vectors.select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    variance_ratios = model.explained[:num_components].tolist()
    whitened_df = whitening.whiten(vectors, model, num_components).dropna(
        subset="whitened"
    )
    error = whitening.identity_error(whitened_df, len(variance_ratios), model.count)

    sums = (
        whitened_df.select(posexplode("embedding")).groupBy("pos").agg(try_sum("col"))
    )
    sums = lit([total for _, total in sorted(sums.collect())]).cast("array<long>")
    count = lit(model.count).cast("long")
    deviation = aggregate(
        zip_with(
            "embedding", sums, lambda x, s: try_subtract(try_multiply(count, x), s)
        ),
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    deviations_df = whitened_df.select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return deviations_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(variance_ratios).cast("array<double>")[col("pos")].alias("explained"),
        lit(error).alias("identity_error"),
    )
