"""A CSV dataset that round-trips values losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstar.folders import StoragePath
from reelstar.sources.revisions import Revisions
from reelstar.tables import Table

# RFC 4180 quoting. Null is written as an empty field and an empty string as a pair of quotes.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so each must be small enough for a single task to read.
ROWS_PER_FILE = 1_000_000


class CsvDataSet:
    """A table stored as CSV files under ``root``, with one directory per partition value.

    Each export is a new revision that replaces the previous one only once it is complete, so
    readers never see a partial export or a mix of two.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table):
        self.spark = spark
        self.table = table
        self._revisions = Revisions(StoragePath(spark, root))

    def replace(self, df: DataFrame) -> None:
        writer = self.table.arrange(df).write.options(
            maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS
        )
        self._revisions.add(
            lambda path: writer.save(path, "csv", partitionBy=self.table.partition)
        )

    def folder(self) -> str:
        """Return the directory of the latest complete export."""
        complete_revisions = self._revisions.complete()
        if not complete_revisions:
            raise FileNotFoundError(
                f"Nothing has been exported to {self._revisions.root}."
            )
        return str(complete_revisions[-1])

    def read(self) -> DataFrame:
        # Spark reads empty strings as null by default. Use a random null sentinel that no stored string matches.
        reader = self.spark.read.schema(self.table.ddl).options(
            nullValue=uuid.uuid4().hex, **CSV_OPTIONS
        )
        return reader.csv(self.folder(), multiLine=True).select(*self.table.columns)
