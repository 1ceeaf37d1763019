"""Test language identification for held-out accuracy and against a reference kernel."""

from __future__ import annotations

import re
import tracemalloc
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from shelfshift.llm import language
from shelfshift.llm.language import fit_language_model, identify_language, ngram_sets
from shelfshift.llm.queries import language_report
from tests.llm.support import (
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    numbered,
    generate_text,
)


def _ngrams(text: str) -> set[str]:
    normalized = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text.lower()} ")
    return {
        normalized[start : start + n]
        for n in range(1, 5)
        for start in range(len(normalized) - n + 1)
    }


def _generate_labelled_rows(count: int, seed: int) -> list[tuple]:
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 40), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "aa"), (None, "123", "zz"), (None, "kalo mina", None)]
    return fit_language_model(
        create_documents_df(spark, _generate_labelled_rows(300, 0) + invalid_rows),
        60,
        landmarks=30,
    )


def test_ngrams_are_deduplicated_across_segments(monkeypatch):
    texts = ["Hello,  hello World!", "", "ÄÖ да 😀", generate_text(Random(0), 30)]
    monkeypatch.setattr(language, "_SEGMENT_CHARS", 7)
    assert np.bincount(ngram_sets(texts, 4)[0]).tolist() == [
        len(_ngrams(text)) for text in texts
    ]


@pytest.mark.parametrize("count, weight_bytes", [(15, 1 << 25), (70, 600)])
def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, monkeypatch, count, weight_bytes
):
    monkeypatch.setattr(language, "_WEIGHT_BYTES", weight_bytes)
    train_rows = _generate_labelled_rows(count, 1)
    test_texts = [text for _, text, _ in _generate_labelled_rows(5, 2)]
    fitted_model = fit_language_model(create_documents_df(spark, train_rows), ridge=0.1)

    def compute_kernel(texts):
        pairs = [[(_ngrams(a), _ngrams(b)) for _, b, _ in train_rows] for a in texts]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    targets = np.array(
        [[lang == label for label in fitted_model.languages] for *_, lang in train_rows]
    )
    dual_coef = np.linalg.solve(
        compute_kernel([text for _, text, _ in train_rows]) + 0.1 * np.eye(count),
        targets,
    )
    outputs = fitted_model.outputs(test_texts)
    assert outputs == pytest.approx(compute_kernel(test_texts) @ dual_coef, abs=0.01)


def test_predicts_language_of_unseen_texts(spark, model):
    rows = collect_sorted_by_id(
        identify_language(
            create_documents_df(spark, _generate_labelled_rows(100, 3)), model
        )
    )
    assert model.languages == tuple(SYLLABLES)
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in rows
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    *no_letter_rows, unknown_script_row = collect_sorted_by_id(
        identify_language(numbered(spark, [None, "", "1 ² 😀", "漢字文"]), model)
    )
    assert [(row["lang_pred"], row["score"]) for row in no_letter_rows] == [
        ("und", 0.0)
    ] * 3
    assert (
        unknown_script_row["lang_pred"] in SYLLABLES
        and unknown_script_row["score"] < 0.5
    )


def test_long_text_is_not_truncated(spark, model):
    text = "kalo " * 200_000 + generate_text(Random(0), 200, "cc")
    assert identify_language(numbered(spark, [text]), model).first().lang_pred == "cc"


def test_large_alphabet_training_uses_under_one_byte_per_ngram_per_landmark(spark):
    rng = Random(5)
    scripts = {"han": range(0x4E00, 0x6000), "hangul": range(0xAC00, 0xBE00)}
    rows = [
        (doc_id, "".join(map(chr, rng.choices(scripts[lang], k=600))), lang)
        for doc_id, lang in enumerate(list(scripts) * 210)
    ]
    tracemalloc.start()
    try:
        fitted_model = fit_language_model(
            create_documents_df(spark, rows[:400]), landmarks=384
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 384 * len(fitted_model.ngrams)
    predictions = collect_sorted_by_id(
        identify_language(create_documents_df(spark, rows[400:]), fitted_model)
    )
    assert all(row["lang_pred"] == row["lang"] for row in predictions)


def test_identifies_200_languages_despite_class_imbalance(spark):
    rng = Random(6)

    def generate_row(lang_id: int) -> tuple:
        letters = [chr(0x4E00 + 12 * lang_id + i) for i in range(12)]
        words = ("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(30))
        return lang_id, " ".join(words), f"x{lang_id:03d}"

    train_df = create_documents_df(
        spark, [generate_row(i) for i in range(200) for _ in range(3 if i % 9 else 60)]
    )
    test_df = create_documents_df(spark, map(generate_row, range(200)))
    predictions = collect_sorted_by_id(
        identify_language(test_df, fit_language_model(train_df))
    )
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.5 for row in predictions
    )
    for max_model_bytes in (10_000, 1_000_000):
        with pytest.raises(ValueError, match="max_model_bytes"):
            fit_language_model(train_df, max_model_bytes=max_model_bytes)


def test_ties_are_broken_by_language_sort_order(model):
    tied_model = replace(model, weights=np.ones_like(model.weights) * [0, 1, 1])
    assert tied_model.predict(["kalo"])[0]["lang_pred"].as_py() == "bb"


def test_model_is_invariant_to_row_order_and_duplicates(spark):
    rows = _generate_labelled_rows(60, 4)
    baseline_model = fit_language_model(
        create_documents_df(spark, rows), 10, landmarks=9
    )
    reordered_model = fit_language_model(
        create_documents_df(spark, rows[::-1] + rows[:1] * 50, 5), 10, landmarks=9
    )
    assert baseline_model.weights == pytest.approx(reordered_model.weights, abs=1e-4)


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = numbered(spark, ["some text"])
    assert (
        identify_language(docs_df, fit_language_model(docs_df)).first().lang_pred
        == "und"
    )


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels = {row.doc_id: row.lang for row in sample["documents"]}
    rows = collect_sorted_by_id(language_report(spark, sample.folder))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) >= 0.97
