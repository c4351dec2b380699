"""Deduplicate the live feed and archive it to Parquet."""

from pyspark.sql import DataFrame

from hotfire.functions.values import finite_or_null, within_sensor_range
from hotfire.streaming.job import StreamJob
from hotfire.streaming.segments import deduplicate_by_position

STORED_READINGS_SCHEMA = (
    "uid bigint, pos bigint, measured_at timestamp, ton int, thrust double, mfr double, vl int, "
    "anomaly_code double, in_range boolean"
)


def deduplicate_readings(feed: DataFrame) -> DataFrame:
    """Deduplicate readings, normalising missing values and converting timestamps to epoch microseconds."""
    normalised_df = feed.selectExpr(
        "uid",
        "pos",
        "unix_micros(measured_at) AS measured_us",
        "unix_micros(sent_at) AS sent_us",
        "ton",
        f"{finite_or_null('thrust')} AS thrust",
        f"{finite_or_null('mfr')} AS mfr",
        "coalesce(vl, 0) AS vl",
        f"coalesce({finite_or_null('anomaly_code')}, 0D) AS anomaly_code",
    )
    return deduplicate_by_position(normalised_df)


class ArchiveReadingsJob(StreamJob):
    """Write every reading exactly once to a Parquet table, flagging whether it is within the sensor range."""

    name = "readings"

    def writer(self, feed):
        readings_df = deduplicate_readings(feed).selectExpr(
            "uid",
            "pos",
            "timestamp_micros(measured_us) AS measured_at",
            "* EXCEPT (uid, pos, measured_us, sent_us)",
            f"{within_sensor_range()} AS in_range",
        )
        return readings_df.writeStream.format("parquet").option(
            "path", self.out.path(self.name)
        )

    def result(self):
        return self.out.spark.read.schema(STORED_READINGS_SCHEMA).parquet(
            self.out.path(self.name)
        )
