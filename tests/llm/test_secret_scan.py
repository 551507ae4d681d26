"""Test secret scanning and redaction. All keys, tokens and passwords in this file are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from wattsleuth.llm.secret_scan import (
    CHARACTER_CLASSES,
    ScanRules,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
RANDOM_KEY = "q7Zp2LxV9mKd4TbR8wYc3NhG"


def expected_pattern_spans(text):
    spans = [
        (match.start(group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans)


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def test_pattern_spans_match_reference_regex_scan(spark):
    rng = random.Random(4)
    parts = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "A1B2C3D4",
    ]
    parts += ["😀", "\n", "0a1b2c3d4e5f", "abc", " ", "token=token : abcdefgh"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(1, 60)))) for n in range(300)]
    rows += [*EDGE_CASE_ROWS, (500, "é token=0a1b2c3d4e5f0a1b2c3d4e5f " * 3000)]
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets"),
        ScanRules(classes=()),
    )
    results = scanned_df.collect()
    assert len(results) == len(rows)
    assert all(row.secrets == expected_pattern_spans(row.text) for row in results)
    assert {span.kind for row in results for span in row.secrets} == {
        "assign",
        "access",
        "hex",
    }
    assert_conflicting_columns_preserved(results)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_peak_entropy_matches_brute_force_sliding_window(spark, characters):
    rng, width = random.Random(5), characters.window
    alphabets = [rng.sample(characters.alphabet, rng.randint(1, 22)) for _ in range(60)]
    rows = [
        (n, "".join(rng.choices(alphabet, k=width + n)))
        for n, alphabet in enumerate(alphabets)
    ]
    peaks_df = documents(spark, rows).select(
        "text", peak_entropy(col("text"), characters)
    )
    for text, peak in peaks_df.collect():
        expected = max(
            entropy(text[i : i + width]) for i in range(len(text) - width + 1)
        )
        assert peak == pytest.approx(expected, abs=1e-9)


def test_flags_high_entropy_strings_unless_allow_listed(spark):
    secrets = [
        RANDOM_KEY,
        RANDOM_KEY.center(424, "a"),
        "9F3A7C1E5B8D2046A1C9E7B35D80F264",
    ]
    allow_listed = [
        string.ascii_lowercase,
        "QuickBrownFoxJumpsOverLazyDog",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    allow_listed += [
        "docs/2024/quick-brown-fox-jumps",
        "1f3a7c9e-5b8d-4026-a1c9-e7b35d80f264",
    ]
    low_entropy = ["xy12" * 30, "z" * 100_000]
    docs = documents(
        spark, [(1, text) for text in secrets + allow_listed + low_entropy]
    )

    def get_flagged_texts(rules):
        return {row.text for row in scan_secrets(docs, rules).collect() if row.secrets}

    assert get_flagged_texts(ScanRules()) == {*secrets}
    assert get_flagged_texts(ScanRules(allow_list=["zzz"])) == {*secrets, *allow_listed}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{RANDOM_KEY}"\ufeff and AKIA{"A1" * 8}': '😀 token = "#"\ufeff and #',
        f"{'0a1b' * 6}\ufeff, password: example.com": "#\ufeff, password: #",
        "é secret=abcdef " * 3000: "é secret=# " * 3000,
    }
    rows = [(1, text, -1) for text in [*cases, "clean", "", None]]
    docs = with_conflicting_columns(
        documents(spark, rows, "doc_id long, text string, n_chars long")
    )
    redacted_df = redact_secrets(docs, mask="#", length_column="n_chars")
    expected = [(text, len(text)) for text in cases.values()]
    expected += [("clean", -1), ("", -1), (None, -1)]
    assert redacted_df.select("text", "n_chars").collect() == expected
    assert redacted_df.dtypes == docs.dtypes


def test_scan_avoids_python_udfs_and_shuffles(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for result in (scan_secrets(docs), redact_secrets(docs)):
        assert not re.search("Python|Arrow|Exchange", physical_plan(result))
    assert scan_secrets(documents(spark, [])).collect() == []
