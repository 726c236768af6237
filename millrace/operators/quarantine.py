"""Load the valid rows of a dataset and quarantine the invalid ones."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.workspace import store


class QuarantineResult(NamedTuple):
    """The accepted and quarantined rows of a load, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, is_valid: Column, output_dir: str
) -> QuarantineResult:
    """Overwrite ``output_dir`` with the rows partitioned into ``outcome=accepted`` and ``outcome=quarantined``.

    A single job writes both partitions, so the input is read once and both outputs always come from the same run.
    """
    outcome = F.when(is_valid, "accepted").otherwise("quarantined")
    stored_df = store(
        df.withColumn("outcome", outcome), output_dir, partition_by=["outcome"]
    )
    return QuarantineResult(
        *(
            stored_df.filter(F.col("outcome") == name).drop("outcome")
            for name in QuarantineResult._fields
        )
    )
