"""Writer for the vector index."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from shelfmark.operators.encoders import TextEncoder


def write_index_snapshot(index: DataFrame, path: str, encoder: TextEncoder) -> None:
    """Write an index snapshot and record the encoder's name and dimension beside it."""
    index.write.mode("errorifexists").parquet(path)
    spark = index.sparkSession
    meta = json.dumps({"encoder": encoder.name, "dimension": encoder.dim})
    spark.createDataFrame([(meta,)], "encoder string").coalesce(1).write.mode("overwrite").text(path + ".encoder")
