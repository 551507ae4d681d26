"""Synthetic readings, extract files and models for tests, including dirty data."""

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq

from wattsleuth.schema import BASIC_FEATURES, EXTENDED_FEATURES, TOTAL_FEATURES

NAN, INF = float("nan"), float("inf")
COLLECTIVE_ACCOUNT_ID = 9_000_000_000
EDGE_CASE_PERIODS = [
    None,
    "",
    "  ",
    "x",
    "202413",
    "202400",
    "2024-01",
    "20240115",
    "๒๐๒๔๐๑",
    "220401",
]
EDGE_CASE_KWH = [None, NAN, INF, -INF, 0.0, -35.0, -0.00001, 999_950.25]
EDGE_CASE_CODES = [
    None,
    "",
    " a1 ",
    "007",
    'x, "y"; z\\',
    "two\nlines",
    "ลุมñ",
    "w" * 3000,
]
EDGE_CASE_NUMBERS = [
    "",
    "NaN",
    "inf",
    "1,234",
    "12 kWh",
    " 7.0 ",
    "+1",
    "1e0",
    "-0",
    "2",
    "Y",
    "9" * 25,
]
COLUMN_TYPES = {
    **dict.fromkeys(["row_no", "ca"], pa.int64()),
    **dict.fromkeys(["inspected", "feature_count", "feature_index"], pa.int32()),
    "kwh_total": pa.float64(),
}
LEGACY_COLUMN_NAMES = {"ca": "inskey", "period": "period2", "kwh_total": "kwh_tot"}
NODE_COLUMNS = (
    "model_name tree_id node_id feature_index threshold left_child right_child w0 w1 leaf_value"
).split()
MODEL_COLUMNS = [
    "model_name",
    "model_kind",
    "feature_count",
    "feature_names",
    "base_margin",
]


def readings(seed, accounts=30, first_year=2023, months=24, dirt=0.03):
    """Generate readings in file order. Violations span consecutive months of much lower usage."""
    rng = random.Random(seed)
    account_ids = [*range(1, accounts + 1), *[COLLECTIVE_ACCOUNT_ID] * (accounts // 2)]
    baselines = [rng.randrange(200, 600) for _ in account_ids]
    violation_starts = [rng.randrange(months * 3 // 2) for _ in account_ids]

    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < dirt else value

    rows = []
    for month_index in range(months):
        year = first_year + month_index // 12
        month = month_index % 12 + 1
        period_variants = [
            f"{year}{month}",
            f" {year}{month:02d}.0",
            "100001",
            "999912",
            *EDGE_CASE_PERIODS,
        ]
        for ca, baseline, violation_start in zip(
            account_ids, baselines, violation_starts
        ):
            is_violation = violation_start <= month_index < violation_start + 4
            kwh = baseline // (10 if is_violation else 1) + rng.randrange(40) / 4
            row = {
                "ca": maybe_corrupt(ca, [None]),
                "period": maybe_corrupt(f"{year}{month:02d}", period_variants),
                "kwh_total": maybe_corrupt(kwh, EDGE_CASE_KWH),
                "inspected": maybe_corrupt(int(is_violation), [None]),
            }
            for column in ("office_code", "trsg", "mru", "installation"):
                row[column] = maybe_corrupt(f"{column[0]}{ca % 3:03d}", EDGE_CASE_CODES)
            rows.insert(maybe_corrupt(len(rows), [len(rows) // 2]), row)
            rows.extend([row] * maybe_corrupt(0, [1]))
    rows.append({**rows[-1], "ca": accounts + 1})
    return [{"row_no": 2**33 + 7 * index, **row} for index, row in enumerate(rows)]


def format_extract_lines(rows, header):
    """Format rows as semicolon-delimited lines under a header of current or legacy column names."""
    legacy_to_current = {
        "id": "trsg",
        **{legacy: name for name, legacy in LEGACY_COLUMN_NAMES.items()},
    }
    fields = [
        legacy_to_current.get(name.lower(), name.lower()) for name in header.split(";")
    ]
    lines = [header]
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow([row.get(field) for field in fields])
        lines.append(buffer.getvalue().rstrip("\r\n").replace("\n", " "))
    return lines


def make_extract_files(seed):
    """Return a mapping of file names to lines. Most files are intentionally malformed."""
    rng = random.Random(seed)
    rows = readings(seed, accounts=8, months=8)
    dirty_rows = [
        {
            **row,
            rng.choice(["ca", "kwh_total", "inspected", "remark"]): rng.choice(
                EDGE_CASE_NUMBERS
            ),
        }
        for row in rows
    ]
    header = "office_code;ca;period;kwh_total;inspected"
    legacy_lines = format_extract_lines(
        dirty_rows, "KWH_TOT;remark;id;INSkey;period2;inspected"
    )
    return {
        "clean.csv": format_extract_lines(
            readings(seed, accounts=4, months=6, dirt=0), header
        ),
        "big export+1.csv": format_extract_lines(
            readings(seed, 14), "trsg;mru;CA;PERIOD;KWH_TOTAL"
        ),
        "older.csv": ["\ufeff" + legacy_lines[0], *legacy_lines[1:]],
        "ragged.csv": [
            *format_extract_lines(dirty_rows, header),
            "",
            "  ",
            header,
            "a;1",
            "a;1;202401;5;0;x",
        ],
        "no_kwh.csv": format_extract_lines(rows, "INSkey;period2;inspected"),
        "commas.csv": [header.replace(";", ","), "o1,1,202401,5,0"],
        "only_header.csv": [header],
    }


def tree(rng, num_features, num_leaves, chain=False):
    """Generate the nodes of a random tree, without model name or tree ID. Node IDs are unordered."""
    node_ids = iter(rng.sample(range(10 * num_leaves), 2 * num_leaves - 1))
    nodes = []

    def build_subtree(size):
        if size == 1:
            weights = (rng.randrange(1, 4000) / 8, rng.randrange(4000) / 8)
            nodes.append((next(node_ids), -1, 9.0, 0, 0, *weights, rng.uniform(-1, 1)))
        else:
            left_size = 1 if chain else rng.randrange(1, size)
            left = build_subtree(left_size)
            right = build_subtree(size - left_size)
            feature = rng.randrange(num_features)
            threshold = (
                float(rng.randrange(600)) if feature < 2 else rng.randrange(24) / 8
            )
            weights = (left[5] + right[5], left[6] + right[6])
            nodes.append(
                (next(node_ids), feature, threshold, left[0], right[0], *weights, 0.0)
            )
        return nodes[-1]

    build_subtree(num_leaves)
    return nodes


def make_catalogue_rows(seed):
    """Generate rows for the models and nodes tables."""
    rng = random.Random(seed)
    models = [
        ("basic_forest", "forest", 3, list(BASIC_FEATURES), 0.0),
        ("extended_forest", "forest", 7, list(EXTENDED_FEATURES), 0.0),
        ("total_forest", "forest", 7, list(TOTAL_FEATURES), 0.0),
        ("cohort_booster", "boosted", 3, list(BASIC_FEATURES), -0.25),
        ("half_named", "forest", 5, ["first", "second"], 0.0),
    ]
    nodes = [
        (name, 3 + 2 * index, *node)
        for name, _, num_features, _, _ in models
        for index, num_leaves in enumerate([30, 1, 9, 70, 2])
        for node in tree(rng, num_features, num_leaves, chain=index == 0)
    ]
    nodes += [("stump", 4, *node) for node in tree(rng, 2, 1)]
    return [*models, ("stump", "forest", 2, [], 0.0)], nodes


def write_readings(path, rows, columns, column_mapping=None):
    schema = pa.schema(
        [(name, COLUMN_TYPES.get(name, pa.string())) for name in ["row_no", *columns]]
    )
    table = pa.Table.from_pylist(random.Random(0).sample(rows, len(rows)), schema)
    pq.write_table(table.rename_columns(column_mapping or {}), path)


def write_data_folder(output_dir):
    def write_table(name, rows, extra_columns, column_mapping=None):
        write_readings(
            output_dir / f"{name}.parquet",
            rows,
            [*LEGACY_COLUMN_NAMES, *extra_columns.split()],
            column_mapping,
        )

    write_table("readings", readings(1, 36, 2019, 74), "inspected office_code")
    write_table(
        "recent_readings", readings(2, 40, 2024, 17), "inspected trsg installation mru"
    )
    write_table(
        "legacy_readings", readings(3, 60, 2022), "inspected", LEGACY_COLUMN_NAMES
    )
    write_table(
        "pilot_readings",
        readings(4),
        "inspected trsg",
        {**LEGACY_COLUMN_NAMES, "trsg": "id"},
    )
    write_table("unlabelled_readings", readings(5, 34), "trsg mru", LEGACY_COLUMN_NAMES)

    lines = [
        {"file_name": name, "line_no": 5 + 2 * index, "line_text": text}
        for name, file_lines in make_extract_files(6).items()
        for index, text in enumerate(file_lines)
    ]
    duplicate_lines = [line for line in lines if line["file_name"] == "ragged.csv"]
    pq.write_table(
        pa.Table.from_pylist(lines + duplicate_lines),
        output_dir / "extract_lines.parquet",
    )

    models, nodes = make_catalogue_rows(7)
    for name, rows, columns in [
        ("saved_models", models, MODEL_COLUMNS),
        ("tree_nodes", nodes, NODE_COLUMNS),
    ]:
        arrays = {
            col: pa.array(values, COLUMN_TYPES.get(col))
            for col, values in zip(columns, zip(*rows))
        }
        pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")
