"""Find and redact credentials by their shape and by their entropy, in SQL expressions alone."""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    char,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    least,
    lit,
    overlay,
    position,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from wattsleuth.llm.frames import constant_array, unused_column_name, text_or_empty

SPANS_TYPE = "array<struct<start:int,priority:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SecretPattern:
    """A secret that a pattern gives away. It is the text of `group`, which must end the match.

    Matches are taken from the left without overlap, and then those that are too short are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A run of `alphabet` is a secret if some `window` of it has `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self):
        if not 0 < self.window < 256:
            raise ValueError("a window has 1 to 255 characters")


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# Windows of random characters average 4.0 and 3.6 bits.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.9
    ),
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.2),
)
# Varied strings that are harmless: UUIDs, placeholders, spelled-out alphabets, and names or
# paths that consist of words and separate numbers.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|xxxxx",
    r"(?i)abcdefghij|0123456789",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|(?<![A-Za-z])[0-9]++(?![A-Za-z])|[/_-])++$",
)


@dataclass(frozen=True)
class ScanRules:
    """What counts as a secret. The allow-list excuses high entropy only, never a known shape.

    With `whole_matches`, a shape's finding also covers what leads up to the secret, such as the
    name that it is assigned to.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False


def scan_secrets(docs: DataFrame, rules: ScanRules = ScanRules()) -> DataFrame:
    """Add `secrets`, a list with the `kind`, `start` and `end` of each finding.

    Positions count code points from 0 and exclude the end. Findings of different kinds may
    overlap; they are ordered by start and then by `priority`, the place of their rule. Rows are
    scanned whole and one by one, with no shuffle, so ids, repeats and other columns play no part.
    A null or empty text has an empty list.
    """
    return docs.withColumn("secrets", secret_spans(text_or_empty(), rules))


def redact_secrets(
    docs: DataFrame,
    rules: ScanRules = ScanRules(),
    mask: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each stretch of `text` that findings cover by `mask`.

    Rows without findings, null texts among them, stay exactly as they are. In the others,
    `length_column` is set to the new length, if the table has that column.
    """
    masked = unused_column_name(docs)
    changes = {"text": coalesce(masked, "text")}
    if length_column in docs.columns:
        changes[length_column] = coalesce(F.length(masked), length_column)
    new_text = _let(
        secret_spans(text_or_empty(), rules),
        lambda spans: when(size(spans) > 0, _mask_spans(text_or_empty(), spans, mask)),
    )
    return docs.withColumn(masked, new_text).withColumns(changes).drop(masked)


def secret_spans(text: Column, rules: ScanRules = ScanRules()) -> Column:
    """The list that `scan_secrets` adds, for a text that is not null."""
    found = [
        _pattern_spans(text, shape, rules.whole_matches, place)
        for place, shape in enumerate(rules.shapes)
    ]
    for place, characters in enumerate(rules.classes, len(found)):
        found.append(_entropy_spans(text, characters, rules.allow_list, place))
    return sort_array(concat(array().cast(SPANS_TYPE), *found))


def peak_entropy(candidate: Column, characters: CharacterClass) -> Column:
    """The highest Shannon entropy, in bits per character, of any full window of `candidate`.

    With c for the count of each symbol, a window's entropy is log2(w) - sum(c log2 c) / w. Each
    step takes one symbol out and one in, and changes only those two terms of the sum. The counts
    are the characters of a string, which SQL can change in one place without visiting the others.
    """
    width = characters.window
    terms = [count * math.log2(max(count, 1)) for count in range(width + 1)]
    term = constant_array(terms, "double")

    def state(counts: Column, total: Column, lowest: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    def recount(old: Column, symbol: Column, change: int) -> Column:
        count = F.ascii(substring(old["counts"], symbol, 1))
        counts = overlay(old["counts"], char(count + change), symbol)
        return state(
            counts, old["total"] + term[count + change] - term[count], old["lowest"]
        )

    def note_lowest(new: Column) -> Column:
        return state(new["counts"], new["total"], least(new["lowest"], new["total"]))

    def lowest_sum(symbols: Column) -> Column:
        def slide(old: Column, at: Column) -> Column:
            shrunk = when(at >= width, recount(old, symbols[at - width], -1)).otherwise(
                old
            )
            grown = _let(shrunk, lambda rest: recount(rest, symbols[at], 1))
            return _let(
                grown, lambda new: when(at < width - 1, new).otherwise(note_lowest(new))
            )

        zeros = repeat(char(lit(0)), len(characters.alphabet))
        start = state(zeros, lit(0.0), lit(terms[width]))
        return aggregate(sequence(lit(0), size(symbols) - 1), start, slide)["lowest"]

    alphabet = lit(characters.alphabet)
    symbols = transform(split(candidate, ""), lambda each: position(each, alphabet))
    return math.log2(width) - _let(symbols, lowest_sum) / width


def _pattern_spans(
    text: Column, shape: SecretPattern, whole_matches: bool, priority: int
) -> Column:
    def secret_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, shape.pattern, shape.group))
        return when(
            length >= shape.min_length, F.length(match) if whole_matches else length
        )

    return _match_spans(text, shape.pattern, secret_length, shape.kind, priority)


def _entropy_spans(
    text: Column, characters: CharacterClass, allow_list: Sequence[str], priority: int
) -> Column:
    allowed = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def secret_length(match: Column) -> Column:
        is_random = peak_entropy(match, characters) >= characters.min_bits
        return when(~match.rlike(allowed) & is_random, F.length(match))

    member = f"[{re.escape(characters.alphabet)}]"
    pattern = f"(?<!{member}){member}{{{characters.window},}}"
    return _match_spans(text, pattern, secret_length, characters.kind, priority)


def _match_spans(
    text: Column,
    pattern: str,
    secret_length: Callable[[Column], Column],
    kind: str,
    priority: int,
) -> Column:
    """The last `secret_length` characters of each match, where that is not null.

    SQL does not tell where matches lie, but the lengths of the matches and their gaps add up to it.
    """

    def span(match: Column, end: Column) -> Column:
        return struct(end - secret_length(match), lit(priority), end, lit(kind))

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(matches, _prefix_scan(strides, lambda a, b: a + b), span).cast(
            SPANS_TYPE
        )
        secrets = F.filter(spans, lambda each: each["start"].isNotNull())
        return when(size(matches) == 0, array().cast(SPANS_TYPE)).otherwise(secrets)

    return _let(regexp_extract_all(text, lit(pattern), 0), locate)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """`text` with one mask for each run of touching spans, of which there must be some."""

    def rebuild(wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The leading character keeps a byte-order mark in the text from being swallowed.
            piece = substring(wide, 4 * start + 1, 4 * (end - start))
            guarded = decode(concat(encode(lit("x"), "UTF-32"), piece), "UTF-32")
            return substr(guarded, lit(2))

        def kept_before(span: Column, at: Column) -> Column:
            first = when(at == 0, between(lit(0), span["start"]))
            return first.when(
                span["start"] > reach[at - 1], between(reach[at - 1], span["start"])
            )

        tail = between(element_at(reach, -1), F.length(text))
        return concat_ws(mask, transform(spans, kept_before), tail)

    # In a fixed-width encoding, a cut does not have to walk the text from its start.
    wide = encode(text, "UTF-32")
    reach = _prefix_scan(spans["end"], greatest)
    return _let(wide, lambda coded: _let(reach, lambda ends: rebuild(coded, ends)))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of a list of counts, by doubling, which takes n log n steps."""

    def widen(totals: Column, power: Column) -> Column:
        step = F.pow(lit(2), power).cast("int")
        wider = transform(
            totals,
            lambda own, at: combine(own, coalesce(get(totals, at - step), lit(0))),
        )
        return when(step < size(totals), wider).otherwise(totals)

    return aggregate(sequence(lit(0), lit(30)), values.cast("array<int>"), widen)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, computing `value` once however often it is used."""
    return transform(array(value), body)[0]
