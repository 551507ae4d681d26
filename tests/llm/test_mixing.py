"""Test domain mixing on synthetic domains, each with a different alphabet."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from wattsleuth.llm.mixing import fit_domains, mix_domains
from wattsleuth.llm.tokens import resolve_tokenizer_path

DOMAIN_ALPHABETS = {"books": "abcdefgh", "code": "ghijklmn", "web": "mnopqrst"}
LABELS_SCHEMA = "doc_id long, domain string"
TRUE_DOMAINS = random.Random(17).choices(list(DOMAIN_ALPHABETS), [2, 1, 7], k=900)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(18)
    rows = [
        (n, random_text(rng, rng.randint(10, 60), DOMAIN_ALPHABETS[name]))
        for n, name in enumerate(TRUE_DOMAINS)
    ]
    mixed_texts = [
        " ".join(
            random_text(rng, 15, alphabet) for alphabet in DOMAIN_ALPHABETS.values()
        )
        for _ in range(30)
    ]
    return documents(spark, [*rows, *enumerate(mixed_texts, 1000), *EDGE_CASE_ROWS])


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [
        *enumerate(TRUE_DOMAINS[:400]),
        (0, TRUE_DOMAINS[0]),
        (None, "web"),
        (1, None),
        (-5, "unseen"),
    ]
    return fit_domains(docs, frame(spark, labels, LABELS_SCHEMA), max_examples=150)


def expected_tokens(rows):
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def test_expected_token_shares_match_target_weights(docs, model):
    weights = {"books": 5, "code": 3, "web": 2}
    mixture = mix_domains(
        with_conflicting_columns(docs, "rate", "posteriors"), model, weights
    )
    rows = mixture.rows.collect()
    total_tokens = sum(len(split_words(row.text)) for row in rows)
    assert expected_tokens(rows) / total_tokens == pytest.approx(
        [0.5, 0.3, 0.2], abs=1e-3
    )
    assert expected_tokens(rows) == pytest.approx(mixture.expected)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert_conflicting_columns_preserved(rows)

    single_domain_rows = [row for row in rows if row.doc_id in range(len(TRUE_DOMAINS))]
    assert all(row.domain == TRUE_DOMAINS[row.doc_id] for row in single_domain_rows)
    sampled_tokens = [
        sum(r.copies * r.n_tokens for r in single_domain_rows if r.domain == name)
        for name in DOMAIN_ALPHABETS
    ]
    assert np.divide(sampled_tokens, sum(sampled_tokens)) == pytest.approx(
        [0.5, 0.3, 0.2], abs=0.04
    )
    expected_copies = Counter(
        (row.doc_id, row.text) for row in rows for _ in range(row.copies)
    )
    sample = mixture.sample().collect()
    assert Counter((row.doc_id, row.text) for row in sample) == expected_copies
    assert {row.rate for row in sample} == {"mine"}


def test_infeasible_target_is_approximated_within_rate_bounds(docs, model):
    rows = mix_domains(docs, model, {"code": 1}, volume=0.5, max_rate=1).rows.collect()
    single_domain_rows = [row for row in rows if row.doc_id in range(len(TRUE_DOMAINS))]
    assert all(row.rate == 1 for row in single_domain_rows if row.domain == "code")
    assert (
        np.mean([row.rate for row in single_domain_rows if row.domain != "code"]) < 0.02
    )


def test_detects_domain_from_sparse_keywords_in_long_texts(spark):
    rng = random.Random(22)
    # Synthetic insults that mark a text as toxic.
    suffixes = ["", "", "", "Grobnik!", "(snarl)"]
    docs = documents(
        spark, [(n, f"{random_text(rng, 300)} {suffixes[n % 5]}") for n in range(400)]
    )
    true_labels = ["toxic" if suffixes[n % 5] else "clean" for n in range(400)]
    model = fit_domains(
        docs, frame(spark, list(enumerate(true_labels[:300])), LABELS_SCHEMA)
    )
    rows = mix_domains(docs, model, {}).rows.collect()
    assert all(row.domain == true_labels[row.doc_id] for row in rows)


def test_counts_tokens_with_configured_tokenizer(spark, model):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = random_text(random.Random(19), 30_000)
    mixture = mix_domains(documents(spark, [(1, text)]), model, {}, tokenizer_path=path)
    assert mixture.rows.first().n_tokens == len(
        Tokenizer.from_file(path).encode(text).ids
    )


def test_handles_empty_labels_and_empty_input(spark, docs, model):
    untrained_model = fit_domains(docs, frame(spark, [], LABELS_SCHEMA))
    rows = mix_domains(docs, untrained_model, {"web": 1}, volume=0.5).rows.collect()
    assert {(row.domain, row.rate) for row in rows} == {(None, 0.5)}
    assert mix_domains(documents(spark, []), model, {"web": 1}).sample().collect() == []
