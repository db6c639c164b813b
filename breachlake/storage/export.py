"""CSV export of an ordered report.

The ordered DataFrame is written in parallel; Spark's range-partitioned sort puts consecutive
rows in consecutive part files, so reading the folder in file-name order gives the report order.
The header is a file of its own, which comes first in that order: the files one after the other are
one CSV file with one header line, however many parts the report has.
Fields holding a comma or a double quote are quoted, with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.storage.store import write_text_file

HEADER_FILE = "header.csv"
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(report: DataFrame, folder: str) -> DataFrame:
    """Writes ``report`` (already ordered) to a new CSV folder and returns it read back in order."""
    report.write.mode("error").options(**CSV_OPTIONS).csv(folder)
    names = (f'"{name.replace(chr(34), chr(34) * 2)}"' if set(name) & set(',"') else name for name in report.columns)
    write_text_file(report.sparkSession, f"{folder}/{HEADER_FILE}", ",".join(names) + "\n")
    return read_exported_csv(report.sparkSession, folder, report.schema)


def read_exported_csv(spark, folder: str, schema) -> DataFrame:
    """Reads an exported folder in file-name order, and in line order within each file."""
    raw = spark.read.schema(schema).options(**CSV_OPTIONS, pathGlobFilter="part-*").csv(folder)
    positioned = raw.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return positioned.orderBy("_file", "_block", "_pos").select(*schema.fieldNames())
