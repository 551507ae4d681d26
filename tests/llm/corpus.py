"""Helpers for building small synthetic test corpora."""

import random
import re

from tests.helpers import frame

DOCS_SCHEMA = "doc_id long, text string"
# Nulls, blanks, duplicate rows, a duplicate id, unusual whitespace and non-ASCII characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, "a row without an id"),
    (None, None),
    (9004, "the very same row"),
    (9004, "the very same row"),
    (9005, "one text under this id"),
    (9005, "another text under this id"),
    (-7, "\ufeffÉté 😀 naïve\u00a0words\u2003stay whole e\u0301 \x00 ΣΑΣ"),
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "_work",
    "_work_",
    "digest",
    "node",
    "order",
    "count",
    "label",
    "rank",
    "a.b",
]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, schema: str = DOCS_SCHEMA):
    return frame(spark, rows, schema)


def with_conflicting_columns(df, *output_columns: str):
    """Add columns whose names collide with internal columns and the given output columns."""
    names = [
        name
        for name in (*CONFLICTING_COLUMNS, *output_columns)
        if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def assert_conflicting_columns_preserved(rows: list, skip=()):
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in skip
    )


def expected_component_ids(ids: list, is_linked) -> list:
    """Return the smallest id in each row's connected component; `is_linked(i, j)` defines edges."""
    components = [{row} for row in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if j not in components[i] and is_linked(i, j):
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    return [
        min((ids[r] for r in members if ids[r] is not None), default=None)
        for members in components
    ]
