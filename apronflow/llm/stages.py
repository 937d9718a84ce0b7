"""Stage tables: results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from apronflow.session import stage_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under ``spark.checkpoint.dir`` and read back.

    The table survives lost executors, and Spark knows its true size: joins with
    it are broadcast only where it is under the session's own threshold."""
    path = stage_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
