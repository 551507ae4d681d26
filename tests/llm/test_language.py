"""Test language identification on synthetic languages, each with a different alphabet."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from wattsleuth.llm.language import (
    codewords,
    fit_languages,
    identify_languages,
    filter_by_language,
)

LANGUAGE_ALPHABETS = {
    "aa": "aeinrstl",
    "bb": "aeinrsko",
    "cc": "aeinuçém",
    "dd": "абвгдежз",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_docs(rng, counts):
    languages = [
        name for name, count in zip(LANGUAGE_ALPHABETS, counts) for _ in range(count)
    ]
    return [
        (n, random_text(rng, rng.randint(8, 80), LANGUAGE_ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_docs(random.Random(13), [900, 60, 60, 12])
    rows += [
        (None, None, "aa"),
        (1, "no label", None),
        (2, "123", "ee"),
        *[rows[0]] * 300,
    ]
    return fit_languages(documents(spark, rows, LABELLED_SCHEMA), max_examples=200)


def test_classifies_held_out_texts_despite_class_imbalance(spark, model):
    rng = random.Random(14)
    rows = (
        make_labelled_docs(rng, [25] * 4)
        + [(None, random_text(rng, 200_000, LANGUAGE_ALPHABETS["cc"]), "cc")] * 2
    )
    docs = with_conflicting_columns(documents(spark, rows, LABELLED_SCHEMA), "score")
    predictions = identify_languages(docs, model).collect()
    assert model.languages == list(LANGUAGE_ALPHABETS) and len(predictions) == len(rows)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    assert sum(row.ambiguous for row in predictions) <= 1
    assert_conflicting_columns_preserved(predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, text) for text in (None, "", " \n", "12 + 3 €", "😀")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row[2:] for row in predictions] == [("und", 0.0, True)] * 5


def test_uses_full_text_and_flags_even_language_mix_as_ambiguous(spark, model):
    rng = random.Random(15)
    aa_alphabet = LANGUAGE_ALPHABETS["aa"]
    bb_alphabet = LANGUAGE_ALPHABETS["bb"]
    mixed_texts = [
        f"{random_text(rng, 200 - n, aa_alphabet)} {random_text(rng, n, bb_alphabet)}"
        for n in range(200)
    ]
    predictions = identify_languages(
        documents(spark, list(enumerate(mixed_texts))), model
    ).collect()
    assert (predictions[10].lang_pred, predictions[190].lang_pred) == ("aa", "bb")
    ambiguous_ids = [row.doc_id for row in predictions if row.ambiguous]
    assert ambiguous_ids and 10 < min(ambiguous_ids) and max(ambiguous_ids) < 190


def test_filter_keeps_only_unambiguous_texts_in_requested_languages(spark, model):
    rows = [
        *make_labelled_docs(random.Random(16), [1, 1, 0, 1]),
        (7, "123", "aa"),
        (8, None, "aa"),
    ]
    docs = documents(spark, rows, LABELLED_SCHEMA)
    assert filter_by_language(docs, model).collect() == rows[:3]
    assert filter_by_language(docs, model, ["dd"]).collect() == rows[2:3]


def test_decode_corrects_single_bit_error(model):
    for bit in range(model.codewords.shape[1]):
        scores = 4.0 * model.codewords
        scores[:, bit] *= -1
        assert model.decode(scores).argmax(axis=1).tolist() == [0, 1, 2, 3]


@pytest.mark.parametrize("classes", [2, 4, 6, 7, 60])
def test_codewords_meet_minimum_hamming_distance(classes):
    codebook = codewords(classes)
    distances = (codebook[:, None] != codebook).sum(axis=2)[np.triu_indices(classes, 1)]
    assert distances.min() >= codebook.shape[1] / 4 and np.all(
        np.abs(codebook.sum(axis=0)) < classes
    )


@pytest.mark.parametrize(
    "examples, answer", [([], "und"), ([(1, "words", "aa")], "aa")]
)
def test_fewer_than_two_languages_need_no_classifier(spark, examples, answer):
    model = fit_languages(documents(spark, examples, LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first().lang_pred
        == answer
    )
    assert filter_by_language(documents(spark, []), model).collect() == []
