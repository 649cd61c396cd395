"""Applying merge requests as they arrive on a stream.

Outcomes depend on all requests together: a request accepted early becomes
a ``repeated_source`` or a ``chain`` when a later request names the same
source or survivor.  So each micro-batch appends its requests to the
received set and re-runs the validated merge of *all* received requests
against the tables as they stood before the first request, publishing that
state as one complete run.  The received set is keyed by batch id, so a
batch replayed after a restart overwrites its own rows instead of adding
them twice, and the final run equals the batch job over all requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martkit.plans.merge import OUTCOME_COLUMNS, MergeRun, publish_merge
from martkit.sources.storage import read_markers


def merge_request_stream(spark: SparkSession, tables_dir: str, requests: DataFrame,
                         folder: str, mode: str = "intended") -> DataFrame:
    """Run the stream to the end of its input; return the outcomes of the newest published run."""
    received = f"{folder}/received"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{received}/batch={batch_id:012d}")
        everything = spark.read.parquet(received).drop("batch")
        run = MergeRun(spark, tables_dir, mode, requests=everything)
        publish_merge(run, f"{folder}/runs/batch={batch_id:012d}")

    q = (requests.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
         .foreachBatch(apply_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_outcomes(spark, folder)


def latest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of the newest completely published run (empty before the first batch)."""
    try:
        marks = read_markers(spark, f"{folder}/runs/batch=*/_published")
    except AnalysisException:
        return spark.createDataFrame(
            [], "request_id bigint, from_id bigint, to_id bigint, outcome string")
    newest = marks.agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{newest}/request_outcomes").select(*OUTCOME_COLUMNS)
