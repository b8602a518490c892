"""Ingest raw review exports into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.execution import spread
from moodmill.sources.exports import LOADED, parse_exports
from moodmill.sources.tables import stored


def ingest_exports(exports: DataFrame, output_dir: str) -> DataFrame:
    """Parse the export files (`file_id`, `body`) once, write their records and return the valid reviews.

    Reviews are written to `<output_dir>/status=loaded`. Records with more fields than their header are quarantined
    in `status=rejected` with their `file_id` and raw text. Empty files are listed in `status=no_records`.
    """
    records = stored(parse_exports(spread(exports, "file_id")), output_dir, "status")
    return records.filter(F.col("status") == LOADED).drop("status", "record")
