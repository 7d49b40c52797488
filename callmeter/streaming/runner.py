"""Run streaming queries with exactly-once writes to table stores.

Spark replays a micro-batch if the query stopped before checkpointing it. To make writes idempotent,
each batch is passed to its handler with a `JobStep`, and stores skip steps they have already applied.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from callmeter.operators.messages import DECODE_ERROR_COLUMN, decode, get_decoded_events
from callmeter.session import cached
from callmeter.sources.files import Directory
from callmeter.sources.registry import Registry, get_current_schemas
from callmeter.sources.store import JobStep, TableStore

Trigger = Mapping[str, str | bool]
BatchHandler = Callable[[DataFrame, JobStep], None]

# Process all currently available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Keep running, with a micro-batch every 30 seconds.
PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "30 seconds"}

_STREAM_JOB_PREFIX = "stream-"


class CheckpointMismatchError(RuntimeError):
    """The checkpoint does not match the output, so rows would be duplicated or lost."""


class OutOfOrderInputError(RuntimeError):
    """A job that requires ordered input received rows too late to include in its result."""


def start(
    stream: DataFrame,
    batch_handler: BatchHandler,
    outputs: Sequence[TableStore],
    checkpoint: str,
    trigger: Trigger,
    registry: Registry | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `batch_handler` with each micro-batch and its step.

    With a `registry`, the stream contains messages and the handler receives the decoded events. The
    registry is reloaded for each batch, so schemas can be added while the query runs. Undecodable
    messages are counted in the step's `skipped_messages`.

    Fails with `CheckpointMismatchError` if the `outputs` were written under another checkpoint or
    are ahead of this one.
    """
    job_name = get_job_name(stream.sparkSession, checkpoint)
    last_applied_id = 0
    for output in outputs:
        markers = output.marks
        if job_name not in markers and any(
            name.startswith(_STREAM_JOB_PREFIX) for name in markers
        ):
            raise CheckpointMismatchError(
                f"{output.path} was filled under another checkpoint"
            )
        last_applied_id = max(last_applied_id, markers.get(job_name, 0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < last_applied_id:
            raise CheckpointMismatchError(
                f"{checkpoint} is at batch {batch_id}, its output at {last_applied_id}"
            )
        if registry is None:
            batch_handler(batch_df, JobStep(job_name, batch_id))
        else:
            with decoding(batch_df, registry, JobStep(job_name, batch_id)) as (
                events,
                step,
            ):
                batch_handler(events, step)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def decoding(
    messages: DataFrame, registry: Registry, step: JobStep
) -> Iterator[tuple[DataFrame, JobStep]]:
    """Yield events decoded with the current schemas, and the step with a `skipped_messages` count."""
    with cached(
        decode(messages, get_current_schemas(messages.sparkSession, registry))
    ) as decoded:
        (skipped_count,) = decoded.agg(F.count(DECODE_ERROR_COLUMN)).first()
        yield get_decoded_events(decoded), step._replace(
            counts={"skipped_messages": skipped_count}
        )


def to_event_stream(stream: DataFrame, registry: Registry | None) -> DataFrame:
    """Return the stream of rows that `start` passes to its handler, for deriving table schemas."""
    if registry is None:
        return stream
    return get_decoded_events(
        decode(stream, get_current_schemas(stream.sparkSession, registry))
    )


def start_all(*query_factories: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start a group of queries. If one fails to start, stop those already running."""
    queries = []
    with ExitStack() as cleanup:
        for start_query in query_factories:
            queries.append(start_query())
            cleanup.callback(queries[-1].stop)
        cleanup.pop_all()
    return queries


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or drops late rows, stop them all and raise."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            for query in queries:
                _require_no_dropped_rows(query.lastProgress)
        for query in queries:
            for progress in query.recentProgress:
                _require_no_dropped_rows(progress)
    finally:
        for query in queries:
            query.stop()


def _require_no_dropped_rows(progress: StreamingQueryProgress | None) -> None:
    if progress and any(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        raise OutOfOrderInputError(
            f"batch {progress.batchId} had rows from before the watermark"
        )


def get_job_name(spark: SparkSession, checkpoint: str) -> str:
    """Get or create the job name. Like batch IDs, it is scoped to the checkpoint's lifetime."""
    directory = Directory(spark, checkpoint)
    if not directory.exists("job-name"):
        directory.write_text("job-name", f"{_STREAM_JOB_PREFIX}{uuid.uuid4().hex}")
    return directory.read_text("job-name")
