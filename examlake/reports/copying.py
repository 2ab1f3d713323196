"""Detect students who repeatedly submitted the same wrong answers at nearly the same time.

Event times are bucketed into slots as wide as the tolerance. A student's identical answers to one question in
one slot are aggregated into a *burst*, keeping only the first and last timestamps: bursts in the same slot always
match, and those in adjacent slots match if their gap is within the tolerance. The join therefore compares
students rather than individual submissions. Hot keys get further optimizations, all of which are exact.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from examlake.functions.events import has_event_time, is_incorrect_submit
from examlake.functions.text import all_non_empty
from examlake.functions.times import floor_micros, to_micros
from examlake.operators.components import find_connected_components
from examlake.operators.joins import semi_join, lookup_join
from examlake.operators.timeline import aggregate_following_rows
from examlake.runtime import materialize, write_through
from examlake.schemas import TAKER_KEY

TOLERANCE = timedelta(seconds=30)
MIN_SHARED_QUESTIONS = 4
# Students with the same answer in one slot are sharded across tasks in groups of this size. Affects performance only.
HOT_KEY_THRESHOLD = 200

_BLOCKING_KEY = ("test_id", "question_id", "answer", "slot")
_PAIR_KEY = ("test_id", "student_id", "partner_id")
_TAKER_QUESTION_KEY = (*TAKER_KEY, "question_id")


def _wrong_answers(events: DataFrame, tolerance: timedelta) -> DataFrame:
    return (
        events.filter(
            is_incorrect_submit()
            & has_event_time()
            & all_non_empty(*_TAKER_QUESTION_KEY, "answer")
        )
        .select(*_TAKER_QUESTION_KEY, "answer", unix_micros("event_time").alias("at"))
        .distinct()
        .withColumn("slot", floor_micros(col("at"), tolerance))
    )


def _aggregate_bursts(answers: DataFrame, min_questions: int) -> DataFrame:
    """Build bursts for students with wrong answers on enough questions. ``load`` orders students by burst count."""
    bursts = answers.groupBy(*_BLOCKING_KEY, "student_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    taker_stats = bursts.groupBy(*TAKER_KEY).agg(
        struct(count("*").alias("bursts"), "student_id").alias("load"),
        count_distinct("question_id").alias("questions"),
    )
    return lookup_join(
        bursts,
        taker_stats.filter(col("questions") >= min_questions).drop("questions"),
        TAKER_KEY,
        "inner",
    )


def _explode_adjacent_slots(bursts: DataFrame, tolerance: timedelta) -> DataFrame:
    """Replicate each burst to the three slots that can contain matches: previous, current and next."""
    slot, width = col("slot"), to_micros(tolerance)
    return bursts.withColumn("slot", explode(array(slot - width, slot, slot + width)))


def _join_within_tolerance(
    probes: DataFrame,
    bursts: DataFrame,
    tolerance: timedelta,
    extra_keys: Sequence[str],
) -> DataFrame:
    """Join probes to higher-``load`` bursts on the blocking key and ``extra_keys``, within the time tolerance."""
    partner_aliases = {"student_id": "partner_id"} | {
        name: f"partner_{name}" for name in ("first", "last", "load")
    }
    gap = greatest("first", "partner_first") - least("last", "partner_last")
    joined = probes.join(
        bursts.withColumnsRenamed(partner_aliases),
        [*reversed(_BLOCKING_KEY), *extra_keys],
    ).filter("load < partner_load")
    matches = joined.filter(gap <= to_micros(tolerance))
    return matches.select(
        *_PAIR_KEY,
        "question_id",
        "answer",
        "first",
        "last",
        "partner_first",
        "partner_last",
    )


def _most_skewed_questions(
    bursts: DataFrame, block_stats: DataFrame, top_n: int
) -> DataFrame:
    """Return each student's ``top_n`` questions, ranked by the total size of the matching blocks."""
    rank_window = Window.partitionBy(*TAKER_KEY).orderBy(
        desc("students"), "question_id"
    )
    return (
        lookup_join(bursts, block_stats, _BLOCKING_KEY, "inner")
        .groupBy(*_TAKER_QUESTION_KEY)
        .agg(F.sum("students").alias("students"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*_TAKER_QUESTION_KEY)
    )


def _find_matches_sharded(
    probe_bursts: DataFrame,
    bursts: DataFrame,
    hot_keys: DataFrame,
    tolerance: timedelta,
) -> DataFrame:
    """Match ``probe_bursts`` to bursts of higher-``load`` students, salting hot keys to spread them across tasks."""
    num_shards = coalesce("shards", lit(1))
    targets = lookup_join(bursts, hot_keys, _BLOCKING_KEY).withColumn(
        "shard", pmod(xxhash64("student_id"), num_shards)
    )
    probes = (
        lookup_join(
            _explode_adjacent_slots(probe_bursts, tolerance), hot_keys, _BLOCKING_KEY
        )
        .filter("top_load IS NULL OR load < top_load")
        .withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
    )
    # An explicit partition count stops AQE from coalescing these partitions, which are small but expensive to process.
    num_partitions = int(bursts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = probes.drop("shards", "top_load").repartition(
        num_partitions, *reversed(_BLOCKING_KEY), "shard"
    )
    return _join_within_tolerance(
        probes, targets.drop("shards", "top_load"), tolerance, ["shard"]
    )


def _find_candidate_matches(
    bursts: DataFrame, tolerance: timedelta, min_questions: int, crowd_size: int
) -> DataFrame:
    """Return matching bursts for all pairs that can reach the threshold, avoiding a full self-join on hot keys.

    The student with fewer bursts is the probe side of each pair, so an account that spams submissions never probes.
    Prefix filtering also applies: a pair sharing n questions is still found if n - 1 of the probing student's
    questions are skipped. The most skewed ones are deferred and checked only against candidates from the rest.
    """
    block_stats = bursts.groupBy(*_BLOCKING_KEY).agg(
        count("*").alias("students"), F.max("load").alias("top_load")
    )
    block_stats = write_through(
        block_stats.filter("students > 1").withColumn(
            "shards", ceil(col("students") / crowd_size)
        )
    )
    deferred = write_through(
        _most_skewed_questions(
            _explode_adjacent_slots(bursts, tolerance), block_stats, min_questions - 1
        )
    )

    probe_bursts = lookup_join(bursts, deferred, _TAKER_QUESTION_KEY, "left_anti")
    matches = materialize(
        _find_matches_sharded(
            probe_bursts,
            bursts,
            block_stats.filter("shards > 1").drop("students"),
            tolerance,
        )
    )
    candidates = matches.select(*_PAIR_KEY).distinct()
    deferred_probes = lookup_join(
        candidates,
        lookup_join(bursts, deferred, _TAKER_QUESTION_KEY, "left_semi"),
        TAKER_KEY,
        "inner",
    )
    return matches.union(
        _join_within_tolerance(
            _explode_adjacent_slots(deferred_probes, tolerance),
            bursts,
            tolerance,
            ["partner_id"],
        )
    )


def _with_match_times(
    matches: DataFrame, answers: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return two rows per match, with ``time`` set to the timestamps of its first and last matching answers.

    The first comes from the burst that starts earlier: its earliest answer within the tolerance of the other
    burst's start. The last uses the same forward as-of lookup on negated timestamps (``sign`` is -1).
    """
    lookup_keys = ["test_id", "question_id", "answer", "holder_id", "sign"]
    boundaries = matches.selectExpr(
        "*",
        "stack(2, 1, first, partner_first, -1, -last, -partner_last) AS (sign, own, other)",
    ).withColumns(
        {
            "holder_id": expr("if(own <= other, student_id, partner_id)"),
            "at": greatest(
                least("own", "other"), greatest("own", "other") - to_micros(tolerance)
            )
            - 1,
        }
    )
    signed_answers = answers.withColumn(
        "sign", explode(lit([1, -1]))
    ).withColumnRenamed("student_id", "holder_id")
    answer_times = semi_join(signed_answers, boundaries, lookup_keys).selectExpr(
        *lookup_keys, "sign * at AS at", "sign * at AS next"
    )
    probes = boundaries.select(
        *lookup_keys, "at", lit(True).alias("is_asked")
    ).distinct()
    next_times = aggregate_following_rows(
        materialize(probes.unionByName(answer_times, allowMissingColumns=True)),
        lookup_keys,
        {"next": F.min},
    )
    match_micros = col("sign") * col("next")
    return lookup_join(
        boundaries, next_times.filter("is_asked"), [*lookup_keys, "at"]
    ).withColumn("time", timestamp_micros(match_micros))


def answer_copying_pairs(
    events: DataFrame,
    tolerance: timedelta = TOLERANCE,
    min_questions: int = MIN_SHARED_QUESTIONS,
    crowd_size: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return all student pairs whose wrong answers match within ``tolerance`` on at least ``min_questions`` of a test."""
    answers = write_through(_wrong_answers(events, tolerance))
    bursts = write_through(_aggregate_bursts(answers, min_questions))
    matches = write_through(
        _find_candidate_matches(bursts, tolerance, min_questions, crowd_size)
    )
    pairs = matches.groupBy(*_PAIR_KEY).agg(
        count_distinct("question_id").alias("shared_questions")
    )
    qualifying_matches = lookup_join(
        matches,
        pairs.filter(col("shared_questions") >= min_questions),
        _PAIR_KEY,
        "inner",
    )
    return (
        _with_match_times(write_through(qualifying_matches), answers, tolerance)
        .groupBy(
            "test_id",
            least("student_id", "partner_id").alias("student_a"),
            greatest("student_id", "partner_id").alias("student_b"),
            "shared_questions",
        )
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    )


def answer_copying_groups(pairs: DataFrame) -> DataFrame:
    """Group students into connected components per test, using :func:`answer_copying_pairs` output as edges."""
    endpoint_cols = ("student_a", "student_b")
    pairs = materialize(pairs.select("test_id", *endpoint_cols))
    degrees = (
        pairs.select("test_id", explode(array(*endpoint_cols)).alias("member"))
        .groupBy("test_id", "member")
        .agg(count("*").alias("direct_links"))
    )
    return (
        find_connected_components(pairs, endpoint_cols, scope=["test_id"])
        .join(degrees, ["test_id", "member"])
        .select(
            "test_id",
            col("member").alias("student_id"),
            "group_id",
            "group_size",
            "direct_links",
        )
    )
