"""Run streaming queries that write to a warehouse through `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closewatch.sources.warehouse import Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        interval: time between micro-batches, such as "5 minutes". If unset, the stream processes
            all available data and then stops, which suits a scheduled run.
        max_files: maximum number of files per micro-batch, for streams whose result does not
            depend on how files are grouped or ordered.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Warehouse, DataFrame], object],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler` on each micro-batch, checkpointing to `streams/<name>`.

    On restart Spark replays the unfinished micro-batch, so `batch_handler` must be idempotent. The
    replay has the same run ID, which keeps its reports from being written twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        run_id = (
            f"{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}-{batch_id:08d}"
        )
        batch_handler(replace(warehouse, spark=spark, run_id=run_id), batch_df)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.folder('streams')}/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
