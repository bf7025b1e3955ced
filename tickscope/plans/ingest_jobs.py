"""Validating raw tick CSV lines into a tick table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import ingest as I
from tickscope.session import fresh_dir, use_utc
from tickscope.sources.tables import read_table


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    """The stored CSV lines, one row per (file, line number).

    Validation is row-local, so the job is a single map stage: no shuffle.
    """
    use_utc(spark)
    return read_table(spark, base, "tick_csv_lines")


def ingest_tick_lines(lines: DataFrame, path: str) -> DataFrame:
    """Validates lines in one pass and stores them below ``path``; returns the accepted ticks.

    ``outcome=accepted`` holds the ticks, ``outcome=rejected`` the lines set aside with their reason.
    """
    checked = I.with_outcome(I.validate_tick_lines(lines))
    checked.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = lines.sparkSession.read.schema(checked.schema).parquet(path)
    return I.accepted_ticks(stored.where("outcome = 'accepted'"))


def ingest_tick_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Accepted ticks of the raw CSV lines, with their file and line number."""
    return ingest_tick_lines(raw_lines(spark, base), fresh_dir(spark, "ingest"))


def quarantine_bad_ticks_job(spark: SparkSession, base: str) -> DataFrame:
    """Rejected raw lines with the first rule each breaks."""
    return I.rejected_lines(I.validate_tick_lines(raw_lines(spark, base)))
