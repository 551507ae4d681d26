"""Compute paragraph-level diffs between texts with invertible Bloom lookup tables (IBLTs).

Each paragraph's digest is inserted into a few cells of a small table (Goodrich and Mitzenmacher,
2011). Subtracting two tables cancels all shared paragraphs, regardless of text length. The
difference is decoded by peeling: a pure cell (one holding a single digest) yields that digest, and
removing it from the table can make other cells pure.

A paragraph is a line stripped of leading and trailing ASCII whitespace. Blank lines, order and
duplicates are ignored, and null text is treated as empty. A paragraph's digest matches Spark's
`xxhash64`. All public functions are row-level expressions, so ids, duplicate rows and other columns
do not affect the result.
"""

import base64
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wattsleuth.llm.batches import (
    as_bytes,
    chunks,
    flatten_bytes,
    list_column,
    struct_column,
)
from wattsleuth.llm.words import GOLDEN_GAMMA, mix

CELLS = 24
CELLS_PER_DIGEST = 3
CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
SPARK_HASH_SEED = 42
DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double, cells long"


def fingerprint(text: Column | str, cells: int = CELLS) -> Column:
    """Return the text's Base64-encoded IBLT. Its size depends only on `cells`, a multiple of 3."""
    _validate_cell_count(cells)

    @arrow_udf("string")
    def sketch(texts: pa.Array) -> pa.Array:
        table_chunks = (
            _build_tables(_hash_paragraphs(texts[rows]), cells)
            for rows in chunks(texts)
        )
        return pa.array(
            [base64.b64encode(table) for chunk in table_chunks for table in chunk],
            pa.string(),
        )

    return sketch(text)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compute the same diff as `compare_versions` using only two stored fingerprints.

    Fingerprint sizes may vary between rows. The result is null if either fingerprint is null, if
    their sizes differ, or if the diff is too large to decode (more than about one paragraph per two
    cells). For those rows, use larger fingerprints or call `compare_versions` on the texts.
    """

    @arrow_udf(DIFF_SCHEMA)
    def compare(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        old_sizes, new_sizes = (
            np.diff(flatten_bytes(batch)[1]) for batch in (old_batch, new_batch)
        )
        result_indices = np.full(len(old_batch), -1)
        results = []
        for size in np.unique(old_sizes):
            rows = np.flatnonzero(
                (old_sizes == size) & (new_sizes == size) & (size > 0)
            )
            diffs, is_decoded = _diff_tables(
                _parse_fingerprints(old_batch.take(rows)),
                _parse_fingerprints(new_batch.take(rows)),
            )
            result_indices[rows[is_decoded]] = sum(map(len, results)) + np.flatnonzero(
                is_decoded
            )
            results.append(diffs)
        return pa.concat_arrays(results).take(
            pa.array(result_indices, mask=result_indices < 0)
        )

    return compare(old, new)


def compare_versions(
    old: Column | str, new: Column | str, cells: int = CELLS
) -> Column:
    """Return a struct describing the paragraph-level diff from text `old` to text `new`.

    `removed` and `added` list paragraph digests. `likeness` is the Jaccard similarity of the two
    paragraph sets, or 1 if both are empty. `cells` is the table size needed to decode the diff: it
    starts at the fingerprint size and doubles until peeling succeeds.
    """
    _validate_cell_count(cells)

    @arrow_udf(DIFF_SCHEMA)
    def compare(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _reconcile(
                    _hash_paragraphs(old_texts[outer][inner]),
                    _hash_paragraphs(new_texts[outer][inner]),
                    cells,
                )
                for outer in chunks(old_texts)
                for inner in chunks(new_texts[outer], max_bytes=4 << 20)
            ]
        )

    return compare(old, new)


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % CELLS_PER_DIGEST:
        raise ValueError(f"cells must be a positive multiple of {CELLS_PER_DIGEST}")


def _hash_paragraphs(texts: pa.Array) -> list[set[int]]:
    return [
        {
            xxhash.xxh64_intdigest(paragraph, SPARK_HASH_SEED)
            for line in text.split(b"\n")
            if (paragraph := line.strip())
        }
        for text in as_bytes(texts).to_numpy(zero_copy_only=False)
    ]


def _parse_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    tables = [
        np.frombuffer(base64.b64decode(encoded), CELL_DTYPE)
        for encoded in fingerprints.to_pylist()
    ]
    return np.stack(tables) if tables else np.zeros((0, CELLS), CELL_DTYPE)


def _checksum(digests: np.ndarray) -> np.ndarray:
    return (mix(digests + GOLDEN_GAMMA) >> 32).astype(np.uint32)


def _cell_indices(digests: np.ndarray, cells: int) -> np.ndarray:
    """Hash each digest to one cell in each of three subtables, independently per table size."""
    subtable_size = cells // CELLS_PER_DIGEST
    subtable_ids = np.arange(CELLS_PER_DIGEST)
    salts = mix((subtable_ids + cells).astype(np.uint64))
    return (mix(digests[:, None] ^ salts) % subtable_size).astype(
        np.int64
    ) + subtable_ids * subtable_size


def _update_cells(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, counts: np.ndarray
) -> None:
    indices = rows[:, None], _cell_indices(digests, tables.shape[1])
    np.add.at(tables["count"], indices, counts[:, None])
    np.bitwise_xor.at(tables["digests"], indices, digests[:, None])
    np.bitwise_xor.at(tables["checks"], indices, _checksum(digests)[:, None])


def _build_tables(digest_sets: Sequence[set[int]], cells: int) -> np.ndarray:
    tables = np.zeros((len(digest_sets), cells), CELL_DTYPE)
    rows = np.repeat(
        np.arange(len(digest_sets)), [len(digest_set) for digest_set in digest_sets]
    )
    digests = np.array(
        [digest for digest_set in digest_sets for digest in digest_set], np.uint64
    )
    _update_cells(tables, rows, digests, np.ones(len(rows), np.int32))
    return tables


def _peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Peel pure cells in place and return the row, digest and sign of each recovered entry."""
    recovered = []
    for _ in range(tables.shape[1]):
        rows, cell_indices = np.nonzero(np.abs(tables["count"]) == 1)
        candidates = tables[rows, cell_indices]
        is_pure = _checksum(candidates["digests"]) == candidates["checks"]
        rows = rows[is_pure]
        candidates = candidates[is_pure]
        _, unique_indices = np.unique(
            candidates["digests"] + mix(rows.astype(np.uint64)), return_index=True
        )
        rows = rows[unique_indices]
        digests = candidates["digests"][unique_indices]
        signs = candidates["count"][unique_indices]
        recovered.append((rows, digests.view(np.int64), signs))
        if not len(rows):
            break
        _update_cells(tables, rows, digests, -signs)
    rows, digests, signs = map(np.concatenate, zip(*recovered))
    order = np.lexsort((digests, rows))
    return rows[order], digests[order], signs[order]


def _diff_tables(old: np.ndarray, new: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the diff of each pair of tables and a mask of the fully decoded diffs."""
    residual = np.empty_like(old)
    residual["count"] = old["count"] - new["count"]
    for field in ("digests", "checks"):
        residual[field] = old[field] ^ new[field]
    rows, digests, signs = _peel(residual)
    removed, added = (
        list_column(digests[mask], rows[mask], len(old))
        for mask in (signs > 0, signs < 0)
    )

    old_count = old["count"].sum(axis=1) // CELLS_PER_DIGEST
    intersection_size = old_count - removed.value_lengths().to_numpy()
    union_size = old_count + added.value_lengths().to_numpy()
    similarity = np.divide(
        intersection_size, union_size, out=np.ones(len(old)), where=union_size > 0
    )
    cells = np.full(len(old), old.shape[1])
    diffs = struct_column(
        removed=removed, added=added, likeness=similarity, cells=cells
    )
    return diffs, ~residual.view(np.uint8).any(axis=1)


def _reconcile(
    old_sets: list[set[int]], new_sets: list[set[int]], cells: int
) -> pa.Array:
    pending_rows, decoded_rows, results = np.arange(len(old_sets)), [], []
    while len(pending_rows):
        old, new = (
            _build_tables([sets[row] for row in pending_rows], cells)
            for sets in (old_sets, new_sets)
        )
        diffs, is_decoded = _diff_tables(old, new)
        decoded_rows.append(pending_rows[is_decoded])
        results.append(diffs.filter(is_decoded))
        pending_rows, cells = pending_rows[~is_decoded], 2 * cells
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(decoded_rows)))
