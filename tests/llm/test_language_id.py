import zlib
from dataclasses import replace

import numpy as np
import pytest

from parcelbook.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    fit_temperature,
    train_language_model,
)
from parcelbook.llm.queries import document_languages
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_tables,
)

# Syllables for three synthetic test languages.
SYLLABLES = {
    "xa": ("ba", "lo", "mi", "ter"),
    "xb": ("ba", "ku", "ri", "ter"),
    "xc": ("жу", "ли", "но", "ba"),
}


def make_labelled_documents(docs_per_language):
    languages = [*SYLLABLES] * docs_per_language
    return [
        (100 + i, generate_text(i, 30, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample, tmp_path):
    docs = read_rows(sample, "documents")
    mislabelled = [
        (doc_id, text, "false" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in docs
    ]
    result = (
        document_languages(spark, write_tables(tmp_path, documents=mislabelled))
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(result.held_out) == [is_held_out(doc_id) for doc_id, _, _ in docs]
    is_correct = (result.lang_pred == [lang for _, _, lang in docs])[result.held_out]
    assert is_correct.mean() >= 0.99 and result.score[
        result.held_out
    ].mean() == pytest.approx(is_correct.mean(), abs=0.05)


def test_edge_case_texts_are_undetermined_iff_they_have_no_letters(spark, tmp_path):
    docs = [
        *make_edge_case_documents(),
        *make_labelled_documents(10),
        (1, "123", "digits"),
        (None, "no id", "unknown"),
    ]
    result = document_languages(spark, write_tables(tmp_path, documents=docs)).collect()
    expected = [
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in docs
    ]
    assert to_multiset(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in result
    ) == to_multiset(expected)
    assert all(
        row.lang_pred in {*SYLLABLES, "und"} and 0 <= row.score <= 1 for row in result
    )


def test_model_is_sparse_deterministic_and_uses_full_text(spark, tmp_path):
    docs_df = make_df(spark, make_labelled_documents(40))
    config = TrainingConfig(sample_rows=60)
    model, retrained_model = (
        train_language_model(df, config) for df in (docs_df, docs_df.repartition(5))
    )
    assert (
        np.array_equal(model.weights, retrained_model.weights)
        and model.temperature == retrained_model.temperature
    )
    assert (
        0
        < len(train_language_model(docs_df, replace(config, l1=2.0)).features)
        < len(model.features) / 2
    )
    assert (
        model.predict(
            generate_text(1, 5000, ["ba", "ter"])
            + " "
            + generate_text(2, 500, SYLLABLES["xc"])
        )[0]
        == "xc"
    )

    texts = [generate_text(3, 20, SYLLABLES["xb"]), "ελληνικά γράμματα", "42", None]
    model.save(spark, str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    assert loaded_model.predict(texts[0]) == model.predict(texts[0])
    assert to_multiset(
        loaded_model.keep_confident(make_df(spark, enumerate(texts)))
    ) == to_multiset(make_df(spark, [(0, texts[0])]))


@pytest.mark.parametrize("label, expected", [(None, ("und", 0.0)), ("xa", ("xa", 1.0))])
def test_training_handles_zero_or_one_language(spark, label, expected):
    docs_df = make_df(spark, [(1, "some words", label)])
    assert train_language_model(docs_df).identify(docs_df).select(
        "lang_pred", "score"
    ).collect() == [expected]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
