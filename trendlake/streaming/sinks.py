"""An update log as a streaming sink, and reading its current state back.

Each micro-batch appends its updated rows with the batch id. The current value of a key is
its row from the highest batch. A batch replayed after a failure appends the same rows under
the same batch id again, which the reader collapses, so the sink is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.operators.quality import latest_per_key

BATCH_COL = "_batch_id"


def append_updates(path: str):
    """A ``foreachBatch`` function appending each batch's rows, tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def current_state(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key from an update log; keys compare NULL-safe, as in grouping."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c != BATCH_COL]
    order = [F.col(BATCH_COL).desc()] + [F.col(c).asc_nulls_last() for c in cols if c not in keys]
    return latest_per_key(log, list(keys), order).select(*cols)


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
