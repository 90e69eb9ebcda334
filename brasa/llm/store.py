"""Small helpers that the corpus operators share: stored intermediate tables and free column names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from brasa.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the table.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores put before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base
