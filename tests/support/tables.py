"""Builders for small test tables. All payments, files and corrupted lines are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from txnrisk.schema import COMPONENTS, CSV_NAMES, PAYMENT_COLUMNS

MODEL_TABLES = ("forest_features", "forest_nodes", "forest_background")
HEADER = [CSV_NAMES[name] for name in PAYMENT_COLUMNS]
MISSING_VALUES = [None, float("nan"), float("inf"), float("-inf")]
UTC_TIMESTAMP = pa.timestamp("us", "UTC")


def read(data_dir, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def write(data_dir, **tables: pa.Table) -> str:
    """Write each table as a single Parquet file in ``data_dir`` and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def copy_model(model_dir, target_dir) -> str:
    return write(target_dir, **{name: read(model_dir, name) for name in MODEL_TABLES})


def generate_payments(labels, seed: int = 0, **columns) -> pa.Table:
    """Generate valid payments with the given labels, shifting ``v4`` and ``v14`` for fraud rows."""
    rng = np.random.default_rng(seed)
    n_rows = len(labels)
    is_fraud = np.array([label == 1 for label in labels], dtype=bool)
    values = {name: rng.normal(size=n_rows) for name in COMPONENTS}
    values["v4"] += 3 * is_fraud
    values["v14"] -= 4 * is_fraud
    values["time_s"] = rng.integers(0, 30 * 86400, n_rows)
    values["amount"] = rng.lognormal(3, 1, n_rows).round(2)
    values |= columns
    return pa.table(
        {
            "txn_id": pa.array(
                values.get("txn_id", 10 + 3 * np.arange(n_rows)), pa.int64()
            ),
            "merchant_id": pa.array(
                values.get("merchant_id", np.arange(n_rows) % 5), pa.int64()
            ),
            **{name: pa.array(values[name], pa.float64()) for name in PAYMENT_COLUMNS},
            "is_fraud": pa.array(labels, pa.int32()),
        }
    )


def write_edge_case_tables(data_dir, model_dir) -> None:
    rng = np.random.default_rng(7)
    card_txns = _edge_case_payments(rng, 360)
    uploads, upload_lines = _edge_case_uploads(rng)
    copy_model(model_dir, data_dir)
    write(
        data_dir,
        card_txns=card_txns,
        score_requests=_edge_case_requests(rng),
        score_log=_edge_case_score_log(rng, card_txns["txn_id"].to_pylist()),
        export_lines=_edge_case_exports(rng),
        uploads=uploads,
        upload_lines=upload_lines,
    )


def _sample_with_replacement(rng, choices, size: int) -> list:
    return [choices[index] for index in rng.integers(len(choices), size=size)]


def _edge_case_payments(rng, n_rows: int) -> pa.Table:
    """Generate payments with missing values, a constant column and extreme ids.

    A third of the rows have identical feature values.
    """
    labels = _sample_with_replacement(rng, [0] * 12 + [1, 1, None, 2], n_rows)
    columns = (
        generate_payments(labels, int(rng.integers(100)))
        .select(PAYMENT_COLUMNS)
        .to_pydict()
    )
    columns["time_s"][:8] = [
        -1.0,
        0.0,
        3599.5,
        3600.0,
        86399.0,
        86400.0,
        -86400.5,
        -1e-9,
    ]
    columns["amount"][:4] = [0.0, -3.5, 1e7, 1.0]
    columns["v27"] = [0.1] * n_rows
    columns["v28"] = [1e4 + value for value in columns["v28"]]
    for values in columns.values():
        values[-n_rows // 3 :] = [values[-1]] * len(values[-n_rows // 3 :])
        for index in [8, *rng.integers(9, n_rows // 2, n_rows // 25)]:
            values[index] = MISSING_VALUES[index % 4]
    txn_ids = [
        -(2**63),
        2**63 - 1,
        0,
        *(2**53 + 1 + rng.permutation(n_rows - 3)).tolist(),
    ]
    merchant_ids = _sample_with_replacement(
        rng, [1, 1, 1, 1, 2, 3, 2**62, None, *range(10, 16)], n_rows
    )
    return generate_payments(
        labels, txn_id=txn_ids, merchant_id=merchant_ids, **columns
    )


def _edge_case_requests(rng) -> pa.Table:
    n_rows = 90
    payments = _edge_case_payments(rng, n_rows)
    sent_at = _sample_with_replacement(
        rng, [None, -1, 0, 3_599_999_999, 3_600_000_000, 1_700_000_000_000_000], n_rows
    )
    thresholds = _sample_with_replacement(
        rng, [0.1, 0.9, 0.5, 0.2, 0.0999, 0.9001, *MISSING_VALUES], n_rows
    )
    requests = pa.table(
        {
            "request_id": payments["txn_id"],
            "sent_at": pa.array(sent_at, UTC_TIMESTAMP),
            "received_at": pa.array(rng.integers(0, 10**11, n_rows), UTC_TIMESTAMP),
            "threshold": pa.array(thresholds, pa.float64()),
            **{name: payments[name] for name in PAYMENT_COLUMNS},
        }
    )
    return requests.take(rng.permutation([*range(n_rows), *range(10), *[20] * 50]))


def _edge_case_score_log(rng, txn_ids: list[int]) -> pa.Table:
    boundary_scores = [
        0.0,
        1.0,
        0.5,
        0.57,
        0.1,
        0.9,
        0.29,
        0.00005,
        0.00015,
        0.03125,
        0.0625,
        1e-300,
    ]
    boundary_scores += [np.nextafter(0.57, 0), np.nextafter(0.5, 1), 1.25, -0.25]
    malformed_probas = [
        None,
        [],
        [0.5],
        *[[0.5, value] for value in MISSING_VALUES],
        [0.2, 0.7, 0.1],
    ]
    outputs_by_model = {
        "RF": [([1 - score, score], None) for score in rng.random(300) ** 4],
        "rf": [
            ([1 - score, score], None)
            for score in _sample_with_replacement(rng, boundary_scores, 200)
        ],
        "KNN": [
            (proba, None)
            for proba in _sample_with_replacement(rng, malformed_probas, 40)
        ],
        "DT": [([0.5, 0.5], None)] * 60,
        "SVM": [
            (None, margin) for margin in [*rng.normal(size=80), 0.0, *MISSING_VALUES]
        ],
        "flat": [(None, 2.0)] * 30,
        'both, "ü"': [([0.3, 0.7], -1.0), (None, 1.0), ([0.9, 0.1], None)] * 20,
        "": [([0.2, 0.8], None)],
        "failed": [(None, None)] * 5,
    }
    rows = [
        (name, *output)
        for name, attempts in outputs_by_model.items()
        for output in attempts
    ]
    model_names, probas, margins = zip(*rows, strict=True)
    scored_at = _sample_with_replacement(
        rng, [-1, 0, 86_399_999_999, 86_400_000_000], len(rows)
    )
    return pa.table(
        {
            "score_id": rng.permutation(len(rows)),
            "model_name": model_names,
            "txn_id": _sample_with_replacement(
                rng, [*txn_ids, *[txn_ids[5]] * 150, 77, 78], len(rows)
            ),
            "scored_at": pa.array(scored_at, UTC_TIMESTAMP),
            "proba": pa.array(probas, pa.list_(pa.float64())),
            "margin": pa.array(margins, pa.float64()),
        }
    )


def _edge_case_files(rng) -> list[tuple[str | None, list[str]]]:
    """Return CSV files as ``(header, lines)``, with one defect per file so none masks another."""
    column_names = [*HEADER, "Class"]

    def make_line(header=column_names, **overrides) -> str:
        defaults = {name: f"{rng.normal():.4f}" for name in header} | {"Class": "0"}
        return ",".join((defaults | overrides)[name] for name in header)

    valid_header = ",".join(column_names)
    shuffled_columns = ["", *rng.permutation([*column_names, "Note"])]
    long_note = '"' + 'naïve, ""quoted"" ' * 2000 + '"'
    files = [
        (
            valid_header,
            [
                make_line(),
                "",
                "   ",
                make_line(V14="-9", V4="7", V12="-6", V17="-5", Class="1"),
            ],
        ),
        ("\ufeff" + ",".join(f'"{name}"' for name in column_names), [make_line()] * 3),
        (
            ",".join(shuffled_columns),
            [
                make_line(shuffled_columns, Note=long_note),
                make_line(shuffled_columns, Note='""'),
            ],
        ),
        (valid_header + ",Time,Class", [make_line() + ",not read,neither"]),
        (",".join(HEADER), [make_line(HEADER) for _ in range(70)]),
        (valid_header, [*[make_line() for _ in range(60)], make_line(V2="late fault")]),
        (valid_header, ["1,2,3", ",", '""']),
        (valid_header, ["", " "]),
        (valid_header, []),
    ]
    invalid_headers = [
        None,
        "",
        valid_header.lower(),
        valid_header.replace(",", ";"),
        '"' + valid_header,
        valid_header[5:],
    ]
    files += [(header, [make_line()]) for header in invalid_headers]
    amounts = [
        "",
        " ",
        "NA",
        "n/A",
        "NaN",
        "NULL",
        '" na "',
        " 1.5 ",
        '"2"',
        "+.5",
        "5.",
        "-1E-3",
    ]
    amounts += [
        "1e-999",
        "1e999",
        "inf",
        "Infinity",
        "15d",
        "0x10",
        "1_0",
        "١",
        "1 2",
        "\t1",
        "-",
    ]
    amounts += [
        ".",
        "1e",
        '"12,50"',
        "12,50",
        ' "1"',
        '"1" ',
        '1"',
        '"1',
        '"1""',
        "none",
    ]
    files += [
        (valid_header, [make_line(), make_line(Amount=amount)]) for amount in amounts
    ]
    files += [
        (
            valid_header,
            [
                make_line(Class=label)
                for label in ["1.0", "-0", "1e0", "2", "", "yes", '"1"']
            ],
        )
    ]
    return files + [(valid_header, [make_line() + ","])]


def _edge_case_exports(rng) -> pa.Table:
    rows = [
        {"file_id": 2**62 + file_no, "line_no": line_no, "line_text": text}
        for file_no, (header, lines) in enumerate(_edge_case_files(rng))
        for line_no, text in enumerate([header, *lines])
        if text is not None
    ]
    return pa.Table.from_pylist(rows).take(rng.permutation(len(rows)))


def _edge_case_uploads(rng) -> tuple[pa.Table, pa.Table]:
    files = _edge_case_files(rng)
    thresholds = [
        *_sample_with_replacement(rng, [None, 0.1, 0.9, 0.35], len(files)),
        0.0999,
        0.95,
        *MISSING_VALUES[1:],
    ]
    files += [files[0]] * (len(thresholds) - len(files))
    uploads = pa.table(
        {
            "upload_id": np.arange(len(files)),
            "file_name": ["same.csv"] * len(files),
            "uploaded_at": pa.array([0] * len(files), UTC_TIMESTAMP),
            "threshold": pa.array(thresholds, pa.float64()),
            "header_text": [header for header, _ in files],
        }
    )
    rows = [
        {"upload_id": upload_id, "line_no": 1 + 2 * index, "line_text": text}
        for upload_id, (_, lines) in enumerate(
            [*files, (None, ["a line of no known upload"])]
        )
        for index, text in enumerate(lines)
    ]
    rows += rows[::5] + rows[:1] * 100
    return uploads, pa.Table.from_pylist(rows).take(rng.permutation(len(rows)))
