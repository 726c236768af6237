"""Generate synthetic payment records for the producer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.draws import DeterministicRandom, generate_record_numbers

# An id is the record's index within a producer run plus a random number, so ids are not unique.
RECORDS_PER_RUN = 100
MAX_RANDOM_ID = 100_000
MAX_AMOUNT = 1_000_000

# Names are built from random syllables to avoid using real people or places.
SYLLABLES = tuple(
    onset + vowel
    for onset in ("b", "d", "f", "k", "l", "m", "n", "r", "t", "v")
    for vowel in "aeiou"
)
STREET_SUFFIXES = ("Avenue", "Close", "Lane", "Road", "Street", "Way")


def generate_payments(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate ``count`` records numbered by ``record_no``. The same seed gives the same rows in any environment."""
    rng = DeterministicRandom(seed)

    def random_word(name: str, num_syllables: int) -> Column:
        return F.initcap(
            F.concat(
                *(
                    rng.choice(f"{name}_{index}", SYLLABLES)
                    for index in range(num_syllables)
                )
            )
        )

    house_number = rng.between("house", 1, 999).cast("string")
    street = F.concat_ws(
        " ",
        house_number,
        random_word("street", 3),
        rng.choice("street_kind", STREET_SUFFIXES),
    )
    town = F.concat_ws(" ", random_word("town", 3), rng.digits("postcode", 5))
    return generate_record_numbers(spark, count).select(
        "record_no",
        (
            F.col("record_no") % RECORDS_PER_RUN + rng.between("id", 1, MAX_RANDOM_ID)
        ).alias("id"),
        F.concat_ws(
            " ", random_word("given_name", 2), random_word("family_name", 3)
        ).alias("name"),
        F.concat_ws("\n", street, town).alias("address"),
        rng.between("amount", 1, MAX_AMOUNT).alias("amount"),
    )
