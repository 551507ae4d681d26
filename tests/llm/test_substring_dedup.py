import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    mutate_text,
    random_text,
    with_conflicting_columns,
    split_words,
)
from wattsleuth.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)


def brute_force_dedup(rows, window_size):
    def extract_ngrams(doc_id, text):
        words = split_words(text)
        sort_key = math.inf if doc_id is None else doc_id
        starts = range(len(words) - window_size + 1)
        return [
            (tuple(words[start : start + window_size]), (sort_key, start))
            for start in starts
        ]

    first_seen, result = {}, Counter()
    for row in rows:
        for ngram, position in extract_ngrams(*row):
            first_seen[ngram] = min(position, first_seen.get(ngram, position))
    for doc_id, text in rows:
        duplicate_starts = [
            position[1]
            for ngram, position in extract_ngrams(doc_id, text)
            if first_seen[ngram] < position
        ]
        removed_indices, words = {
            start + i for start in duplicate_starts for i in range(window_size)
        }, split_words(text)
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result[doc_id, len(words), len(removed_indices), retained_words] += 1
    return result


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(window=7, shard_excerpts=5, common_anchor=6),
    ],
)
def test_dedup_matches_brute_force(spark, search):
    rng = random.Random(12)
    passage = random_text(rng, 70).split()
    texts = [random_text(rng, rng.randint(1, 90)) for _ in range(40)]
    texts += [mutate_text(rng, text, 1) for text in texts[:20]] + [
        texts[0].replace(" ", "\n ")
    ]
    for _ in range(40):
        start = rng.randrange(60)
        excerpt = passage[start : start + rng.randint(5, 45)]
        prefix = random_text(rng, rng.randint(0, 9))
        suffix = random_text(rng, rng.randint(0, 9))
        texts.append(" ".join([prefix, *excerpt, suffix]))
    texts += [
        " ".join(rng.choices("ab", [9, 1], k=rng.randint(5, 150))) for _ in range(30)
    ]
    texts += [
        "la " * 300,
        "tic tac toe " * 40,
        " ".join(passage).upper(),
        *[texts[1]] * 60,
    ]
    texts += [f"{random_text(rng, 15_000)} " * 2]
    rows = list(zip(rng.sample(range(9000), len(texts)), texts)) + EDGE_CASE_ROWS
    rows += [(9100, random_text(rng, 30))] * 2 + [(None, " ".join(passage))]

    deduped_rows = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows), "n_words"), search
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text)))
        for r in deduped_rows
    )
    assert actual == brute_force_dedup(rows, search.window)
    assert_conflicting_columns_preserved(deduped_rows)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "a b c"),
        (2, " é\n\na b  c\tend a\nb c"),
        (3, None),
        (4, "a b c"),
        (5, " a  b "),
    ]
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), SubstringDedupConfig(window=3)
    ).orderBy("doc_id")
    assert deduped_df.select("text", "removed").collect() == [
        ("a b c", []),
        (" é\n\nend ", [(1, 4), (5, 8)]),
        (None, []),
        ("", [(0, 3)]),
        (" a  b ", []),
    ]


def test_empty_input_produces_empty_output(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
