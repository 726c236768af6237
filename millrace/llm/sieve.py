"""A Bloom filter using built-in Spark functions, for prefiltering the large side of a join before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit rows in the filter, regardless of member count. This caps the broadcast size.
BLOOM_FILTER_SLOTS = 1 << 21


def with_bloom_filter_match(
    df: DataFrame, members: DataFrame, hash_col: str, output_col: str
) -> DataFrame:
    """Add a boolean column flagging rows whose ``hash_col`` value may be in ``members``, with no false negatives.

    The low 33 bits must be uniformly distributed. With ten million members, the false positive rate is about 1 in 40.
    """
    slot = F.shiftrightunsigned(hash_col, 12) % BLOOM_FILTER_SLOTS
    mask = F.expr(
        f"shiftleft(1L, int({hash_col} & 63)) | shiftleft(1L, int(({hash_col} >>> 6) & 63))"
    )
    bloom_filter = members.groupBy(slot.alias("slot")).agg(
        F.bit_or(mask).alias("set_bits")
    )
    joined = df.withColumn("slot", slot).join(F.broadcast(bloom_filter), "slot", "left")
    return joined.select(
        *df.columns,
        (F.col("set_bits").bitwiseAND(mask) == mask).eqNullSafe(True).alias(output_col),
    )
