"""Data rows of marker-led sheets (patients, dispensing)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.cells import cell, is_empty_cell


def data_rows(sheet: DataFrame, marker: str) -> DataFrame:
    """Non-empty rows after each upload's first marker row.

    The marker of an upload is the lowest ``row_no`` whose cell 0 equals
    ``marker`` exactly; a later row repeating the marker is data.  An upload
    without a marker has no data rows.  The marker table holds one row per
    upload, so the join back is cheap whatever the sheet size.
    """
    markers = (sheet.filter(cell(0) == F.lit(marker))
               .groupBy("upload_id").agg(F.min("row_no").alias("_marker_row")))
    return (sheet.join(markers, "upload_id")
            .filter((F.col("row_no") > F.col("_marker_row")) & ~is_empty_cell(0))
            .drop("_marker_row"))


def project_positional(rows: DataFrame, columns, keep: tuple[str, ...] = ("upload_id", "row_no")) -> DataFrame:
    """Name sheet cells by position: cell ``i`` becomes column ``columns[i]``; header text is ignored."""
    return rows.select(*keep, *[cell(i).alias(name) for i, name in enumerate(columns)])
