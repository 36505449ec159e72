"""Record the files that a job skipped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from countyworks.sinks.warehouse import WriteMode, Table, Warehouse

_log = logging.getLogger(__name__)


def skipped_files_table(name: str) -> Table:
    return Table(
        name,
        "file_id bigint, bucket_name string, file_name string, defect string",
        WriteMode.REPLACE,
    )


def record_skipped_files(
    warehouse: Warehouse, table: Table, parsed_df: DataFrame
) -> None:
    """Overwrite the table with the files that have a ``defect``, and log its location if there are any."""
    warehouse.commit({table: parsed_df.filter(col("defect").isNotNull())})
    if n_files := warehouse.read(table).count():
        _log.warning(
            "%d files could not be read; they are named in %s",
            n_files,
            warehouse.folder.resolve(table.name),
        )
