"""Deterministic sampling of whole sittings, stratified by test."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lit, shiftright, xxhash64

from examlake.functions.events import is_event_type
from examlake.functions.text import all_non_empty
from examlake.operators.histograms import with_group_position
from examlake.operators.joins import lookup_join
from examlake.runtime import write_through
from examlake.schemas import EVENTS, SITTING_KEY

SAMPLED_EVENTS = {**EVENTS, "weight": "double"}

# Rank each test's sittings in 2**_RANGE_BITS separate hash ranges to spread a very large test over many tasks.
_RANGE_BITS = 12


def sample_events(events: DataFrame, seed: int, one_in: int = 10) -> DataFrame:
    """Sample exactly one in ``one_in`` of each test's sittings, rounded up, and return all their events.

    Sittings are ranked by a hash of their key and the seed, and the lowest hashes are selected.
    ``weight`` is the number of sittings that each sampled sitting represents.
    """
    hashed_sittings = (
        events.filter(all_non_empty(*SITTING_KEY))
        .select(*SITTING_KEY)
        .distinct()
        .withColumn("lot", xxhash64(lit(seed).cast("bigint"), *SITTING_KEY))
    )
    sampled_keys = (
        with_group_position(
            hashed_sittings,
            ["test_id"],
            shiftright("lot", 64 - _RANGE_BITS),
            ["lot", "session_id"],
        )
        .withColumn("quota", ceil(col("total") / one_in))
        .filter("position <= quota")
        .selectExpr(*SITTING_KEY, "total / quota AS weight")
    )
    return lookup_join(events, write_through(sampled_keys), SITTING_KEY, "inner")


def sampled_sittings(sample: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`sample_events` to one row per sitting."""
    return sample.groupBy(*SITTING_KEY).agg(
        count("*").alias("event_count"),
        (count_if(is_event_type("test_submit")) > 0).alias("submitted"),
        F.max("weight").alias("weight"),
    )
