"""Writing an intermediate table where every executor can read it again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickscope.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as Parquet below the shared folder and read back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
