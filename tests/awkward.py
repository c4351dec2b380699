"""Builders for a small, synthetic test dataset that covers the edge cases of every input table."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hotfire.schema import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 3, 9, 6, 59, 58, tzinfo=UTC)
HEADER = "timestamp,ton,thrust,mfr,vl,anomaly_code"
MODES = (
    "steady",
    "Steady",
    " steady",
    "burst, cold",
    "étalonnage",
    "\U0001f680",
    "Ａ",
    None,
)
UNITS = (1, 13, 2, 14, 0, 25, 12, 15, 3, 13)
LONG_RUN, SPARSE_RUN = 2**62 + 1, 2**62 + 2

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named table's schema. Missing keys become null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run(uid: int, sn: int, **overrides) -> dict:
    """Build a complete run metadata row, then apply ``overrides``."""
    rng = np.random.default_rng(abs(uid))
    return {
        "uid": uid,
        "filename": f"run{uid}.csv",
        "test_id": int(rng.integers(1, 25)),
        "sn": sn,
        "test_pressure": float(rng.choice([5.5, 11, 23])),
        "test_mode": MODES[uid % len(MODES)],
        "vl1": True,
        "vl2": False,
        "vl3": None,
        "anomalous": (True, False, False, None)[uid % 4],
        "anomaly_code": float(uid % 13) / 2,
        "cumulated_throughput": float(rng.uniform(0, 20)),
        "cumulated_on_time": float(rng.uniform(0, 7)),
        "cumulated_pulses": float(rng.integers(20000)),
    } | overrides


def make_firing_readings(
    uid: int, n_rows: int, thrust_level: float = 1.0, **overrides
) -> list[dict]:
    """Generate readings whose single-precision thrust and flow lag a pulsed valve command."""
    rng = np.random.default_rng(abs(uid))
    rows = []
    thrust = 0.0
    ton = uid % 2
    for pos in range(n_rows):
        ton = 1 - ton if rng.random() < 0.08 else ton
        thrust += 0.4 * (ton * thrust_level - thrust)
        row = {
            "uid": uid,
            "pos": pos,
            "time_s": pos / 100,
            "ton": ton,
            "thrust": float(np.float32(thrust + rng.normal(0, 0.01))),
            "mfr": float(np.float32(900 * thrust + rng.normal(0, 20))),
            "vl": 0,
            "anomaly_code": (0.0, None, 3.0, 5.0, 0.0)[pos // 9 % 5],
        }
        rows.append(row | overrides)
    return rows


def corrupt_readings(rows: list[dict], error_rate: float) -> list[dict]:
    """Inject missing and out-of-range values in place, and return the readings with some duplicates appended."""
    rng = np.random.default_rng(len(rows))
    faults = {
        "time_s": (None, NAN, -1.0),
        "ton": (None, 2),
        "thrust": (None, NAN, INF, 16.0, -0.1),
        "mfr": (None, NAN, -INF, 3000.0, -11.0),
        "vl": (None, 1),
        "anomaly_code": (NAN, INF, -2.0),
    }
    for row in rows:
        row |= {
            name: values[rng.integers(len(values))]
            for name, values in faults.items()
            if rng.random() < error_rate
        }
    duplicates = [
        row | {"pos": rows[-1]["pos"] + 3 + i} for i, row in enumerate(rows[::17])
    ]
    return rows + duplicates


def archive() -> tuple[list[dict], list[dict]]:
    """Build the rows for ``run_metadata`` and ``run_samples``."""
    metadata = [run(uid, UNITS[uid % len(UNITS)]) for uid in range(-2, 40)]
    samples = []
    for row in metadata:
        samples += corrupt_readings(
            make_firing_readings(
                row["uid"], 70 + 3 * row["uid"], row["test_pressure"] / 20
            ),
            0.006,
        )

    long_run = corrupt_readings(make_firing_readings(LONG_RUN, 1200), 0.01)
    for row in long_run[:40] + long_run[300:520] + long_run[-90:]:
        row["thrust"] = None
    for row in long_run[600:800]:
        row |= {"ton": 1, "anomaly_code": 7.0}
    sparse_run = [
        row | {"pos": row["pos"] ** 3 - 5000}
        for row in corrupt_readings(make_firing_readings(SPARSE_RUN, 150), 0.01)
    ]
    edge_case_runs = {
        LONG_RUN: long_run,
        SPARSE_RUN: sparse_run,
        101: make_firing_readings(101, 1, ton=1),
        102: make_firing_readings(102, 11),
        103: make_firing_readings(103, 30, ton=0, thrust=0.0),
        104: make_firing_readings(104, 90, ton=1, thrust=-0.0625),
        105: make_firing_readings(105, 80, thrust=None, time_s=None, ton=None),
        106: make_firing_readings(
            106, 100, time_s=1.0, ton=1, thrust=0.5, mfr=None, anomaly_code=0.0
        ),
        107: [
            row | {"ton": ton}
            for row, ton in zip(
                make_firing_readings(107, 5), (1, 0, None, 0, 1), strict=True
            )
        ],
    }
    metadata += [
        run(uid, sn)
        for uid, sn in zip(edge_case_runs, (17, 4, 5, 18, 19, 20, 6, 7, 8), strict=True)
    ]
    samples += [
        row for rows in edge_case_runs.values() for row in rows
    ] + make_firing_readings(999, 80)

    metadata[3] |= {"test_pressure": None, "anomaly_code": NAN}
    metadata[4] |= {"cumulated_throughput": INF, "anomaly_code": None}
    metadata[5] |= {"cumulated_on_time": -1e-6}
    metadata[6] |= {"cumulated_pulses": NAN}
    metadata += [*metadata[:8], metadata[0], run(998, 9), run(998, 9)]
    return metadata, [
        samples[i] for i in np.random.default_rng(0).permutation(len(samples))
    ]


def make_live_feed() -> tuple[list[dict], list[dict]]:
    """Build live run metadata and ``live_samples`` rows, with lost, duplicate and late packets."""
    open_pulse_run = make_firing_readings(205, 60) + [
        row | {"pos": 60 + 700 * row["pos"]}
        for row in make_firing_readings(205, 30, ton=1)
    ]
    runs = [
        corrupt_readings(make_firing_readings(201, 300), 0.01),
        [
            row | {"pos": row["pos"] + 3950}
            for row in corrupt_readings(make_firing_readings(202, 320), 0.002)
        ],
        [
            row | {"pos": row["pos"] - 75}
            for row in make_firing_readings(2**61 + 1, 200)
        ],
        make_firing_readings(204, 50),
        open_pulse_run,
        make_firing_readings(206, 1, ton=1),
    ]
    feed = []
    for rows in runs:
        for row in rows:
            packet = row["pos"] // 20
            measured_at = START_TIME + timedelta(milliseconds=10 * row["pos"])
            delay = {3: 7200, 5: 10, 6: 10.000001}.get(packet % 11, 0.25)
            reading = row | {
                "measured_at": measured_at,
                "sent_at": measured_at + timedelta(seconds=delay),
            }
            feed += [reading] * {9: 0, 2: 2}.get(packet % 11, 1)
    return [
        run(201, 3),
        run(202, 4),
        run(202, 4),
        run(2**61 + 1, 15),
        run(205, 0),
        run(206, 16),
    ], feed


def to_csv_text(
    rows: list[dict],
    header: str = HEADER,
    use_timestamps: bool = False,
    newline: str = "\n",
) -> str:
    """Format readings as the CSV content of a recording file."""

    def format_cell(row: dict, column: str) -> str:
        value = row.get("time_s" if column.startswith("time") else column)
        if value is None or not math.isfinite(value):
            return "" if value is None else "NaN"
        if use_timestamps and column.startswith("time"):
            return f"{START_TIME + timedelta(seconds=value):%Y-%m-%d %H:%M:%S.%f}"
        return str(value)

    lines = [
        ",".join(format_cell(row, column.strip()) for column in header.split(","))
        for row in rows
    ]
    return newline.join([header, *lines, ""])


# Synthetic, deliberately malformed recording files and their expected statuses.
EDGE_CASE_FILES = {
    "null.csv": (None, "empty"),
    "blank.csv": ("\n\r\n", "empty"),
    "header only.csv": (HEADER, "ok"),
    "notes.csv": ("bench note\nall fine", "ok"),
    "wide.csv": (f"{HEADER}\n0,1,x,1,0,0\n0,1,1,1,0,0,\n", "bad_line"),
    "suffix.csv": (f"{HEADER}\n0,1,1d,1,0,0", "bad_value"),
    "infinite.csv": (f"{HEADER}\n0,1,1,1e999,0,0", "bad_value"),
    "lower nan.csv": (f"{HEADER}\n0,nan,1,1,0,0", "bad_value"),
    "mixed times.csv": ("time,ton\n1.5,1\n2025-03-04 05:07:39,1", "bad_value"),
    "no such day.csv": ("time,ton\n2025-02-30 05:07:39,1", "bad_value"),
    "seven decimals.csv": ("time,ton\n2025-02-03 05:07:39.1234567,1", "bad_value"),
    "first time missing.csv": ("time,ton\n,1\n2025-03-04 05:07:39,0", "ok"),
    "révisé/%.csv": (
        "\ntime,timestamp,ton,ton,vl\nx,1e1, 1.9 ,x,?\n\n \n,+.5,-0.9,,3e9\n,2.,4e10,0,-1.5",
        "ok",
    ),
}

# Synthetic, deliberately malformed metadata lines and their expected rejection reasons (None if accepted).
EDGE_CASE_LINES = {
    None: "missing_identifier",
    "": "missing_identifier",
    "uid,filename,test_id,sn": "missing_identifier",
    "401,,1,1": "missing_identifier",
    '401,"",1,1': "missing_identifier",
    "9223372036854775808,big.csv,1,1": "missing_identifier",
    "402,a.csv,1,1,,,,,,,,,,,": "too_many_cells",
    '403,"a.csv,1,1': "unclosed_quote",
    '403,a.csv,1,1,5,"said ""hi""': "unclosed_quote",
    "9223372036854775807.9,max.csv,-1.9,.5": None,
    '4.04e2,"a,""b"".csv", 13.0 ,+2,1d, Mixed Case ,TRUE, 0 ,yes,1.0,none,Infinity,"8,5",1E3': None,
    '405,#short.csv,1,13,1e-3,5" nozzle': None,
}


def delivery() -> tuple[list[dict], list[dict]]:
    """Build the rows for ``metadata_lines`` and ``recording_files``."""
    lines, files = list(EDGE_CASE_LINES), []

    def add_metadata_line(uid: int, sn: int, **overrides) -> None:
        cells = (
            "" if value is None else str(value)
            for value in run(uid, sn, **overrides).values()
        )
        lines.append(",".join(f'"{cell}"' if "," in cell else cell for cell in cells))

    def add_recording_file(
        folder: str, filename: str, text: str | None, hour: int = 1
    ) -> None:
        version = {
            "file_id": len(files) + 2**40,
            "delivered_at": START_TIME + timedelta(hours=hour),
        }
        files.append(
            version | {"folder": folder, "filename": filename, "csv_text": text}
        )

    headers = (
        HEADER,
        "time,ton,thrust,mfr",
        " mfr , thrust,bed_temp,ton,time",
        HEADER,
        "time,thrust,mfr",
    )
    for uid in range(30, 52):
        sn = UNITS[uid % len(UNITS)]
        rows = corrupt_readings(
            make_firing_readings(uid, 400 if uid == 33 else 60 + uid, 0.5 + uid / 100),
            0.005,
        )
        text = to_csv_text(
            rows, headers[uid % 7 % 5], uid % 3 == 0, "\r\n" if uid % 4 == 0 else "\n"
        )
        add_metadata_line(uid, sn)
        add_recording_file("train" if sn <= 12 else "test", f"run{uid}.csv", text)
    for uid, (filename, (text, _)) in enumerate(EDGE_CASE_FILES.items(), start=301):
        add_metadata_line(uid, 5, filename=filename, test_pressure=None)
        add_recording_file("train", filename, text)

    valid_csv = to_csv_text(make_firing_readings(7, 40))
    add_recording_file("train", "run30.csv", "ton\nspoiled", hour=2)
    add_recording_file("test", "run31.csv", "ton\nolder", hour=0)
    add_recording_file("train", "run32.csv", valid_csv)
    for filename in ("misfiled.csv", "unlisted.csv", "SHOUT.CSV", "notes.txt"):
        add_recording_file("test", filename, valid_csv)
    add_metadata_line(351, 2, filename="misfiled.csv")
    add_metadata_line(352, 14, filename="SHOUT.CSV")
    add_metadata_line(353, 16, filename="run33.csv")
    add_metadata_line(36, 12, test_pressure=99.0)
    lines += lines[-3:]
    return [
        {"line_no": 3 * i, "line_text": text} for i, text in enumerate(lines)
    ], files


def make_saved_models() -> list[dict]:
    """Build model rows covering zero standard deviation, unknown features, no intercept and intercept only."""
    terms = [
        ("plain", "intercept", 0, 1, 0.3),
        ("plain", "rolling_mean", 0.3, 0.35, 0.2),
        ("plain", "mfr_lag1", 390, 470, 0.15),
        ("plain", "pulses", 7000, 6000, -0.001),
        ("it's odd", "ton", 0.5, 0, 0.4),
        ("it's odd", "Ton", 0, 1, 9),
        ("it's odd", "thrust", 0, 1, 9),
        ("zero", "intercept", 5, 7, 0),
        ("unrelated", "sn", 0, 1, 1),
    ]
    columns = ("model_name", "feature", "feature_mean", "feature_std", "coefficient")
    return [dict(zip(columns, term, strict=True)) for term in terms]


def write_edge_case_tables(folder: Path) -> str:
    """Write all six edge-case tables to ``folder`` and return its path."""
    (metadata, samples), (live_runs, feed), (lines, files) = (
        archive(),
        make_live_feed(),
        delivery(),
    )
    return write_tables(
        folder,
        run_metadata=metadata + live_runs,
        run_samples=samples,
        live_samples=feed,
        metadata_lines=lines,
        recording_files=files,
        saved_models=make_saved_models(),
    )
