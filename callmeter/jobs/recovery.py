"""Recovery jobs: backfill the history table from the topic and retry dead letters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.functions.measures import event_timestamp
from callmeter.functions.utc import utc_date
from callmeter.operators.joins import repeat_rows
from callmeter.operators.messages import get_dead_letters, decode, get_decoded_events
from callmeter.operators.topic_audit import count_copies_by_source
from callmeter.schema import DEAD_LETTER_SCHEMA, EVENT_FIELDS, MESSAGE_POSITION_COLUMNS
from callmeter.session import cached
from callmeter.sources.history_table import HistoryTable
from callmeter.sources.registry import EventSchema
from callmeter.sources.split_topic import DeadLetterRouter, get_events_with_date
from callmeter.sources.store import JobStep, TableStore


def insert_missing(
    events: DataFrame,
    table: HistoryTable,
    step: JobStep | None = None,
    every_copy: bool = False,
) -> int:
    """Append events missing from the history table as a single load; return the count.

    Events are compared on all ten fields. A missing event is inserted once or, with `every_copy`,
    until its stored count matches its count in the topic. The topic retains days of data and the
    history table years, so partitions for other dates are pruned without being listed.
    """
    event_dates = events.select(utc_date(event_timestamp()).alias("event_date"))
    copy_counts = count_copies_by_source(
        events, table.read(table.pieces_touched_by(event_dates))
    )
    copies_to_insert = (F.col("in_topic") if every_copy else F.lit(1)) - F.col(
        "in_history"
    )
    with cached(
        repeat_rows(copy_counts, copies_to_insert).select(*EVENT_FIELDS)
    ) as missing:
        count = missing.count()
        if count or step:
            table.append_load(missing, step)
    return count


def merge_topic(
    messages: DataFrame,
    schemas: Sequence[EventSchema],
    table: HistoryTable,
    quarantine_path: str,
) -> int:
    """Replay a topic and insert events missing from the history table; return the count.

    Undecodable messages go to `quarantine_path`. The merge is idempotent for both tables.
    """
    with cached(decode(messages, schemas)) as decoded:
        quarantine_new_dead_letters(
            get_dead_letters(decoded),
            TableStore(table.spark, quarantine_path).create(DEAD_LETTER_SCHEMA),
        )
        return insert_missing(get_decoded_events(decoded), table)


def quarantine_new_dead_letters(
    dead_letters: DataFrame, quarantine: TableStore, step: JobStep | None = None
) -> None:
    """Append dead letters that are not already quarantined, matching on partition and offset."""
    new_dead_letters = dead_letters.join(
        quarantine.read(), list(MESSAGE_POSITION_COLUMNS), "left_anti"
    )
    quarantine.append(new_dead_letters.hint("rebalance"), step)


def retry_dead_letters(router: DeadLetterRouter, schemas: Sequence[EventSchema]) -> int:
    """Move dead letters that decode with `schemas` to the events table; return the count.

    Events are written before the dead letters are removed. If a run fails between the two steps,
    the next run deduplicates against the stored events on partition and offset.
    """
    events = router.events
    dead_letters = router.letters
    pieces = dead_letters.pieces()
    with cached(decode(dead_letters.read(pieces).drop("reason"), schemas)) as decoded:
        recovered = get_events_with_date(decoded)
        count = recovered.count()
        if count:
            events.add_columns(recovered.schema)
            existing = events.read(events.pieces_touched_by(recovered))
            events.append(
                recovered.join(existing, list(MESSAGE_POSITION_COLUMNS), "left_anti")
            )
        dead_letters.replace(pieces, get_dead_letters(decoded))
    return count
