"""Table schemas and test campaign constants."""

SAMPLING_RATE_HZ = 100
SEED = 42

# Serial number range of the training units and test ID range of the acceptance tests.
FIRST_TRAIN_UNIT, LAST_TRAIN_UNIT = 1, 12
FIRST_ACCEPTANCE_TEST = 1
LAST_ACCEPTANCE_TEST = 12
PLANNED_UNITS, PLANNED_TESTS = 24, 112

# Physical measurement ranges of the sensors: thrust in N, mass flow in mg/s.
PHYSICAL_RANGES = {"thrust": (-0.1, 15.0), "mfr": (-10.0, 3000.0)}

SPLITS = ("train", "test")
SIGNALS = ("thrust", "mfr")
PERFORMANCE_COLUMNS = ("thrust_mean", "mfr_mean")
FLAG_COLUMNS = ("vl1", "vl2", "vl3", "anomalous")
AGE_COLUMNS = ("cumulated_throughput", "cumulated_on_time", "cumulated_pulses")
READING_VALUE_COLUMNS = ("time_s", "ton", "thrust", "mfr", "vl", "anomaly_code")

METADATA_TYPES = {
    "uid": "bigint",
    "filename": "string",
    "test_id": "bigint",
    "sn": "bigint",
    "test_pressure": "double",
    "test_mode": "string",
    "vl1": "boolean",
    "vl2": "boolean",
    "vl3": "boolean",
    "anomalous": "boolean",
    "anomaly_code": "double",
    "cumulated_throughput": "double",
    "cumulated_on_time": "double",
    "cumulated_pulses": "double",
}
CLEAN_METADATA_COLUMNS = (*METADATA_TYPES, "split")

RUN_METRIC_TYPES = {
    "thrust_mean": "double",
    "thrust_std": "double",
    "thrust_min": "double",
    "thrust_max": "double",
    "thrust_median": "double",
    "mfr_mean": "double",
    "mfr_std": "double",
    "mfr_min": "double",
    "mfr_max": "double",
    "mfr_median": "double",
    "on_time_test": "double",
    "pulses_count": "bigint",
    "avg_pulse_duration": "double",
    "max_pulse_duration": "double",
    "min_pulse_duration": "double",
    "duty_cycle": "double",
    "duration": "double",
    "anomaly_duration": "double",
}
RUN_METRICS = tuple(RUN_METRIC_TYPES)


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


TABLE_SCHEMAS = {
    "run_metadata": to_ddl(METADATA_TYPES),
    "run_samples": (
        "uid bigint, pos bigint, time_s double, ton int, thrust double, mfr double, vl int, "
        "anomaly_code double"
    ),
    "metadata_lines": "line_no bigint, line_text string",
    "recording_files": (
        "file_id bigint, folder string, filename string, delivered_at timestamp, csv_text string"
    ),
    "live_samples": (
        "uid bigint, pos bigint, measured_at timestamp, sent_at timestamp, ton int, thrust double, "
        "mfr double, vl int, anomaly_code double"
    ),
    "saved_models": (
        "model_name string, feature string, feature_mean double, feature_std double, coefficient double"
    ),
}
