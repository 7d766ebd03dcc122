"""Streaming jobs for outage notices. State is stored in tables, so duplicates are detected however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wattshed.jobs.notices import NOTICE_COLUMNS, NOTICES
from wattshed.keys import AREA_KEYS
from wattshed.operators.revisions import anti_join_null_safe
from wattshed.plans.outages import (
    NOTICE_KEYS,
    sum_daily_losses,
    deduplicate_notices,
    select_effective_notices,
    parse_notices,
)
from wattshed.sinks.table import PARTITION_BY_AREA, StoredTable, Table
from wattshed.streaming.runner import build_table_writer
from wattshed.workspace import cached, scratch_tables

# A notice can affect any day in its area, so both tables are partitioned by area instead of by time.
EFFECTIVE_NOTICES = Table("governing_notices", NOTICE_COLUMNS, PARTITION_BY_AREA)
DAILY_OUTAGE = Table(
    "daily_outage",
    "area_id bigint, failure_day date, failure_mw double",
    PARTITION_BY_AREA,
)


def append_new_notices(fetched: DataFrame, output_dir: str) -> DataStreamWriter:
    """Deduplicate notices and append those that are not already stored."""

    def process_batch(table: StoredTable, batch: DataFrame) -> None:
        table.insert_new(deduplicate_notices(batch), NOTICE_KEYS)

    return build_table_writer(fetched, NOTICES, output_dir, process_batch)


def keep_daily_outage(fetched: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain unavailable MW per day. A notice that supersedes another can reduce or delete a daily total.

    Most notices are duplicates, so only areas whose effective notices change are recomputed. The totals are
    written first so that a batch replayed after a restart still detects the same changes.
    """

    def process_batch(daily_table: StoredTable, batch: DataFrame) -> None:
        notices_table = EFFECTIVE_NOTICES.open(batch.sparkSession, output_dir)
        with cached(
            parse_notices(batch).select(*NOTICE_KEYS)
        ) as incoming, scratch_tables(batch.sparkSession) as stage:
            stored_notices = notices_table.read_around(incoming).join(
                incoming.select(*AREA_KEYS).distinct(), AREA_KEYS, "left_semi"
            )
            effective_notices = select_effective_notices(
                stored_notices.unionByName(incoming)
            )
            changed_areas = (
                anti_join_null_safe(effective_notices, stored_notices, NOTICE_KEYS)
                .select(*AREA_KEYS)
                .distinct()
            )
            changed_area_notices = stage(
                effective_notices.join(changed_areas, AREA_KEYS, "left_semi")
            )
            daily_table.refresh(
                changed_area_notices, AREA_KEYS, sum_daily_losses(changed_area_notices)
            )
            notices_table.replace(changed_area_notices, AREA_KEYS)

    return build_table_writer(fetched, DAILY_OUTAGE, output_dir, process_batch)
