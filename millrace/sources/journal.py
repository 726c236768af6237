"""An append-only log for tracking job progress."""

import json

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import paths


class Journal:
    """A directory of small, immutable JSON records with contiguous sequence numbers starting at 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known = 0

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. Uses exponential search to avoid listing the directory."""
        step = 1
        while step:
            if self.has(self._known + step):
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def has(self, number: int) -> bool:
        """Return whether a record with the given sequence number exists."""
        return paths.exists(self.spark, self._path(number))

    def read(self, number: int) -> dict:
        """Read the record with the given sequence number."""
        return json.loads(paths.read_file(self.spark, self._path(number)))

    def write(self, number: int, record: dict) -> None:
        """Append a record. Raises ``FileExistsError`` if another writer already used the sequence number."""
        paths.write_new_file(
            self.spark, self._path(number), json.dumps(record).encode()
        )
        self._known = number

    def records(self, schema: str) -> DataFrame:
        """Read all records as a DataFrame with the fields in ``schema``."""
        return self.spark.read.schema(schema).json(self.folder, mode="FAILFAST")

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"
