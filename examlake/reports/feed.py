"""Ingestion reconciliation and schema drift reports for the raw feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    json_object_keys,
    min_by,
    when,
)

from examlake.functions.json_objects import (
    get_last_value_by_name,
    infer_member_types,
    mask_json_values,
)
from examlake.functions.times import HOUR, floor_time
from examlake.operators.ingest import (
    PAYLOAD_KEYS,
    REJECTION_REASONS,
    parse_lines,
    with_json_members,
)
from examlake.operators.timeline import agg_columns
from examlake.schemas import EVENT_KEY


def ingest_reconciliation(messages: DataFrame) -> DataFrame:
    """Count lines per publish hour by outcome: rejected for one of three reasons, duplicate, or kept."""
    lines = parse_lines(messages).withColumns(
        {
            "hour": floor_time("publish_time", HOUR),
            "outcome": coalesce(
                "reason", when(isnull("event_id"), "without_id").otherwise("with_id")
            ),
        }
    )
    # Grouping sets compute hourly line counts and each event's first publish hour in a single scan.
    grouped_lines = lines.groupingSets(
        [["outcome", "hour"], ["outcome", *EVENT_KEY]], "outcome", "hour", *EVENT_KEY
    ).agg(
        when(isnotnull("hour"), count("*")).otherwise(0).alias("lines"),
        floor_time(min_by("publish_time", "message_id"), HOUR).alias("publish_hour"),
    )

    def count_lines(outcome: str) -> Column:
        return F.sum(when(col("outcome") == outcome, col("lines")).otherwise(0))

    unique_event_count = count_if(isnull("hour") & (col("outcome") == "with_id"))
    return grouped_lines.groupBy("publish_hour").agg(
        F.sum("lines").alias("line_count"),
        *(count_lines(reason).alias(reason) for reason in REJECTION_REASONS),
        (count_lines("with_id") - unique_event_count).alias("duplicates"),
        (count_lines("without_id") + unique_event_count).alias("kept"),
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the line count and first and last seen times for each payload key and JSON type.

    Lines from one client build share their keys and structure, so they are pre-aggregated before exploding the keys.
    """
    payload_shapes = (
        with_json_members(messages)
        .filter(isnotnull("members"))
        .groupBy(
            json_object_keys("payload").alias("names"),
            mask_json_values("payload").alias("outline"),
        )
        .agg(
            count("*").alias("line_count"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )
    return (
        payload_shapes.withColumn("types", infer_member_types("outline"))
        .withColumn("field_name", explode(array_distinct("names")))
        .groupBy(
            "field_name",
            get_last_value_by_name(col("field_name"), "names", "types").alias(
                "json_type"
            ),
        )
        .agg(
            *agg_columns({"line_count": F.sum, "first_seen": F.min, "last_seen": F.max})
        )
        .withColumn("in_contract", col("field_name").isin(PAYLOAD_KEYS))
    )
