"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

Sampling a source at 1.4 times its size gives each document one copy, plus a second with probability 0.4.
Independent Bernoulli sampling would deviate from the target. Instead, pairs of documents randomly
redistribute their fractional mass, in words, until one has a full copy or none. This preserves each
document's inclusion probability and the total mass, so only a source's final remainder is rounded.

Sampling runs as a tree reduction: each node processes a few dozen candidates and passes one remainder to its
parent, so a source of any size is distributed across the cluster. Only built-in Spark SQL functions are used.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from examlake.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    array_literal,
    explode_range,
    text_or_empty,
)
from examlake.operators.histograms import with_group_position
from examlake.operators.joins import semi_join, lookup_join
from examlake.runtime import write_through

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

FAN_IN = 64
ROWS_PER_UNIT = 4096


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up weights by source name. Unlisted and null sources get ``default``."""
    entries = [{"key": source, "value": weight} for source, weight in weights.items()]
    weight_map = map_from_entries(
        array_literal(entries, "array<struct<key string, value double>>")
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(default))
    )


def repeating_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``pattern`` over the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = asc_nulls_last("source")
        partitioned = write_through(
            sources.repartitionByRange(order).withColumn("range", spark_partition_id())
        )
        index = ((col("position") - 1) % len(pattern)).cast("int")
        ranked = with_group_position(
            partitioned.withColumn("all", lit(True)), ["all"], col("range"), [order]
        )
        return ranked.select(
            *sources.columns,
            array_literal(list(pattern), "array<double>")[index].alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies to sample for each row of ``doc_id``, ``source`` and ``text``.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed. Returns ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size). Each source's
    sampled word count is within half of one document of its target, and the result is deterministic.

    A null source forms its own group. Null and blank texts have size 0 and are never sampled. Duplicate rows
    and rows with a null id are treated like any other row. Other columns are ignored.
    """
    rows = _plan_units(docs, weighting, budget, max_epochs, seed).withColumn(
        "place", explode_range(col("n_rows"))
    )
    copies = expr("(n_copies + place) div n_rows")
    sampled_words = (copies * col("size")).alias("taken")
    return rows.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words,
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns.

    If copies don't divide evenly among rows with the same id, source and text, the remainder is taken from
    the row with the smallest hash.
    """
    units = _plan_units(docs, weighting, budget, max_epochs, seed)
    join_keys = ["source", "content"]
    base_copies = units.groupBy(*join_keys).agg(
        expr("sum(n_copies) div sum(n_rows) AS copies")
    )
    remainders = lookup_join(
        units.filter("n_rows > 1 OR unit <> content"), base_copies, join_keys
    )
    remainders = write_through(
        remainders.selectExpr(
            *join_keys, "unit", "n_copies - copies * n_rows AS copies"
        ).filter("copies > 0")
    )

    rows = docs.select("source", _content_hash(seed), struct("*").alias("row"))
    sampled = lookup_join(
        rows, base_copies.filter("copies > 0"), join_keys, "inner"
    ).select("row", "copies")
    if not remainders.isEmpty():
        min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        representatives = (
            semi_join(rows, remainders, join_keys).groupBy(*join_keys).agg(min_hash_row)
        )
        sampled = sampled.union(
            lookup_join(remainders, representatives, join_keys, "inner")
            .repartition("unit")
            .select("row", "copies")
        )
    return sampled.select("row", explode_range(col("copies"))).select("row.*")


def _content_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("content")


def _plan_units(
    docs: DataFrame, weighting: Weighting, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return one row per sampling ``unit`` (a bounded group of ``n_rows`` duplicates) with its total ``n_copies``."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    distinct_docs = docs.groupBy("doc_id", "source", size, _content_hash(seed)).agg(
        count("*").alias("n_equal")
    )
    units = write_through(
        distinct_docs.withColumn(
            "part", explode_range(ceil(col("n_equal") / ROWS_PER_UNIT))
        )
        .withColumn(
            "n_rows",
            least(col("n_equal") - col("part") * ROWS_PER_UNIT, lit(ROWS_PER_UNIT)),
        )
        .withColumn("unit", expr("if(part = 0, content, xxhash64(content, part))"))
        .drop("n_equal", "part")
    )
    sources = units.groupBy("source").agg(
        expr("sum(size * n_rows) AS source_size"), count("*").alias("n_units")
    )
    sources = write_through(weighting(sources))
    expected_copies = when(col("size") > 0, col("n_rows") * col("epochs")).otherwise(
        0.0
    )
    weighted_units = lookup_join(
        units, _with_targets(sources, budget, max_epochs), ["source"]
    ).withColumn("expected", expected_copies)
    extra_copies = _apply_dependent_rounding(
        weighted_units, sources.agg(F.max("n_units")).first()[0] or 1
    )
    return lookup_join(weighted_units, extra_copies, ["source", "unit"]).withColumn(
        "n_copies", expr("floor(expected) + nvl(extra, 0)")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` and ``epochs`` by water-filling: raise the words per weight until no more sources hit the cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        totals = sources.agg(
            count_if(is_capped).alias("n_capped"),
            F.sum(
                col("source_size") * float(budget) - when(is_capped, cap).otherwise(0)
            ).alias("open_words"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
            count_if(~coalesce(weight >= 0, lit(False))).alias("n_invalid"),
        ).first()
        if totals.n_invalid or budget < 0 or max_epochs < 0:
            raise ValueError(
                "Weights, the budget and the number of epochs must be 0 or more."
            )
        if totals.n_capped <= n_capped or not totals.open_weight:
            break
        words_per_weight = totals.open_words / totals.open_weight
        n_capped = totals.n_capped
    target = least(weight * words_per_weight, cap)
    epochs = least(try_divide(target, col("source_size")), lit(float(max_epochs)))
    return sources.withColumns({"target": target, "epochs": epochs})


def _apply_dependent_rounding(units: DataFrame, max_units_per_source: int) -> DataFrame:
    """Return ``source``, ``unit`` and ``extra`` (always 1) for units whose ``expected`` copy count is rounded up."""
    mass = ((col("expected") - floor("expected")) * col("size")).alias("mass")
    leaf = pmod("unit", "n_units").alias("node")
    candidates = units.select("source", leaf, "size", "unit", mass).filter("mass > 0")
    selected_dfs = []
    for _ in range(
        max(math.ceil(math.log2(max_units_per_source) / math.log2(FAN_IN)), 1)
    ):
        # Sort by descending size so that the final rounded remainder tends to be a small document.
        sorted_candidates = sort_array(
            collect_list(struct("size", "unit", "mass")), asc=False
        )
        nodes = candidates.groupBy(
            "source", expr(f"node div {FAN_IN}").alias("node")
        ).agg(sorted_candidates.alias("line_up"))
        node_results = write_through(
            nodes.select(
                "source", "node", _pivotal_sample(col("line_up")).alias("outcome")
            )
        )
        selected_dfs.append(
            node_results.select("source", explode("outcome.winners").alias("unit"))
        )
        candidates = node_results.select("source", "node", "outcome.pivot.*")
    selected_dfs.append(candidates.filter("2 * mass >= size").select("source", "unit"))
    return reduce(DataFrame.unionByName, selected_dfs).withColumn("extra", lit(1))


def _pivotal_sample(candidates: Column) -> Column:
    """Run pivotal sampling over ``candidates``. Return the selected units (``winners``) and the final ``pivot``."""
    initial_state = struct(
        candidates[0].alias("pivot"), array().cast("array<long>").alias("winners")
    )
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Assign the combined mass to the pivot or ``challenger``, up to its size, preserving both expected values."""
    pivot = state["pivot"]
    total_mass = pivot["mass"] + challenger["mass"]
    min_mass = greatest(total_mass - challenger["size"], lit(0.0))
    max_mass = least(total_mass, pivot["size"])
    uniform_draw = shiftrightunsigned(
        xxhash64(pivot["unit"], challenger["unit"]), 11
    ) / float(1 << 53)
    pivot_is_recipient = uniform_draw * (max_mass - min_mass) < pivot["mass"] - min_mass

    def transfer_mass(pair: Column) -> Column:
        recipient, donor = pair[0], pair[1]
        is_full = total_mass >= recipient["size"]
        next_pivot = when(
            is_full, donor.withField("mass", total_mass - recipient["size"])
        )
        selected_units = when(
            is_full, array_append(state["winners"], recipient["unit"])
        )
        return struct(
            next_pivot.otherwise(recipient.withField("mass", total_mass)).alias(
                "pivot"
            ),
            selected_units.otherwise(state["winners"]).alias("winners"),
        )

    return evaluate_once(
        when(pivot_is_recipient, array(pivot, challenger)).otherwise(
            array(challenger, pivot)
        ),
        transfer_mass,
    )
