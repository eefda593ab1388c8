"""Keeping the history tables current while source rows arrive as streams.

Every streaming job here follows one pattern. Each micro-batch is reduced on
its own and appended to a table in the shared folder; the table is read
through a reduction that is idempotent and independent of order (greatest
``src_seq`` per key, latest issue per target, distinct periods). A replayed
batch after a failure therefore only appends rows that the read collapses,
so a restart from the stream checkpoint loses nothing and duplicates nothing,
and the final table does not depend on where batch boundaries fell.
"""

from .jobs import (
    ExclusionTables,
    read_exclusion_periods,
    read_forecast_latest,
    read_metered_upsert,
    start_clean_history,
    start_exclusion_periods,
    start_forecast_latest,
    start_metered_upsert,
)

__all__ = [
    "ExclusionTables",
    "read_exclusion_periods",
    "read_forecast_latest",
    "read_metered_upsert",
    "start_clean_history",
    "start_exclusion_periods",
    "start_forecast_latest",
    "start_metered_upsert",
]
