"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet and read back as the
next stage's ``docs``, so losing an executor only requires recomputing part of one stage. All stages
except the last preserve the input columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shelfshift.llm.language import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
    has_letter,
    identify_language,
)
from shelfshift.llm.lines import drop_common_lines
from shelfshift.llm.memory import small_arrow_batches
from shelfshift.llm.mixing import word_count
from shelfshift.llm.near_duplicates import drop_near_duplicates
from shelfshift.llm.packing import pack_pieces
from shelfshift.llm.queries import (
    SEQUENCE_TOKENS,
    fit_source_mix,
    read,
    build_sequence_pieces,
)
from shelfshift.llm.text import WORD_PATTERN
from shelfshift.session import ScratchWorkspace, scratch_table

MIN_LANGUAGE_SCORE = 0.5


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all columns in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or does not confidently match a known language.

    If ``model`` is omitted, one is fitted on the documents with a ``lang`` label. Raises
    ``ValueError`` if there is text to classify but no training data. Duplicate rows get the same
    result, text is never truncated, empty input gives empty output, and other columns pass through
    regardless of name.
    """
    model = model or fit_language_model(docs)
    if not model.languages and not docs.filter(has_letter("text")).isEmpty():
        raise ValueError(
            "No text has a lang to learn from; label some, or pass a fitted model"
        )
    predictions_df = identify_language(_wrap_rows(docs), model)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return predictions_df.filter(is_known).select("row.*")


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents and update ``n_chars``.

    Each such line is kept in one document. A row is dropped if this removes all its words; rows
    that had no words are kept. Rows with the same id count as one document. Text is never
    truncated, empty input gives empty output, and other columns pass through regardless of name.
    """
    wrapped_df = _wrap_rows(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("n_dropped") > 0, F.length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    should_keep = (col("n_dropped") == 0) | col("text").rlike(WORD_PATTERN)
    with small_arrow_batches(spark):
        cleaned_df = drop_common_lines(wrapped_df)
    return cleaned_df.filter(should_keep).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the least id.

    Texts that are null or have no words are never duplicates. Texts of any length are compared
    whole, an empty table stays empty, and other columns pass through under any name.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source meets its target word count.

    Copies keep their ``doc_id``, rows with no words appear once, and null counts as its own source.
    Text is never truncated, empty input gives empty output, and other columns pass through.
    """
    _, mixture = fit_source_mix(docs)
    return mixture.apply(docs, word_count("text"))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: Callable = scratch_table
) -> DataFrame:
    """Return one row per document piece, with its token ids and position in the packed output.

    Duplicate rows are included. Null text yields only the end-of-document token, and long text is
    split into pieces. Empty input gives empty output, and other columns are dropped. ``keep``
    materializes the pieces until they are assigned to sequences.
    """
    with small_arrow_batches(spark):
        return pack_pieces(build_sequence_pieces(docs), SEQUENCE_TOKENS, keep=keep)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Intermediate tables, each about the size of the corpus, are deleted at the end.
    """
    docs = read(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchWorkspace(spark) as workspace, small_arrow_batches(spark):
        for stage in upstream_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return scratch_table(final_stage(spark, docs, sf_dir, keep=workspace.table))
