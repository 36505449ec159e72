"""Run streaming queries that write to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from countyworks.scratch import scratch_scope
from countyworks.sinks.warehouse import Table, Warehouse

_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class Stage:
    """A streaming DataFrame and its ``foreachBatch`` handler, checkpointed under ``name``.

    Spark replays an unfinished micro-batch on restart, so ``handle`` must be idempotent.
    """

    name: str
    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    output_mode: str = "append"


def run_stages(
    warehouse: Warehouse, *stages: Stage, interval: str | None = None
) -> None:
    """Run the stages sequentially, processing the data that arrived since each one's last run, then return.

    With a trigger ``interval`` such as ``"30 seconds"``, the stages instead run concurrently and poll
    for new data until one of them fails or is stopped.
    """
    with ExitStack() as stack:
        queries = []
        for stage in stages:
            queries.append(query := _start(warehouse, stage, interval))
            stack.callback(query.stop)
            if not interval:
                query.awaitTermination()
        while not any(
            query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
        ):
            continue


def write_stream_to_tables(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    build_writes: Callable[[DataFrame], Mapping[Table, DataFrame]],
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run a single stage that commits each micro-batch's writes under its batch ID, making replays idempotent."""

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        commit_label = f"{name}-{batch_id}"
        if warehouse.is_committed(commit_label):
            # Stateful operators only commit their state once the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            warehouse.commit(build_writes(batch), commit_label)

    run_stages(
        warehouse, Stage(name, stream, commit_once, output_mode), interval=interval
    )


def _start(warehouse: Warehouse, stage: Stage, interval: str | None) -> StreamingQuery:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            stage.handle(batch, batch_id)

    writer = (
        stage.stream.writeStream.foreachBatch(process_batch)
        .outputMode(stage.output_mode)
        .option(
            "checkpointLocation", warehouse.folder.resolve(f"_checkpoints/{stage.name}")
        )
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
