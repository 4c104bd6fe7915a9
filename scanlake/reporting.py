"""Persist and log reports of files or columns that need an operator's attention."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from scanlake.scratch import save, scratch_path

log = logging.getLogger(__name__)


def write_and_log(
    df: DataFrame, subject: str, path: str | None = None, level: int = logging.WARNING
) -> DataFrame:
    """Write ``df``, log each row and the total count, and return the written table.

    Rows are fetched to the driver one partition at a time, and only if logging is enabled for
    ``level``. Without a ``path``, the table is temporary and lasts until the application ends.
    """
    path = path or scratch_path(df.sparkSession, "report")
    saved_df, row_count = save(df, path), 0
    if log.isEnabledFor(level):
        for row_count, row in enumerate(saved_df.toLocalIterator(), 1):
            log.log(level, "%s: %s", subject, row.asDict())
    if row_count:
        log.log(level, "%s: %d in all, stored at %s", subject, row_count, path)
    return saved_df
