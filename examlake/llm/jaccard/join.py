"""Distributed execution plan for the Jaccard similarity join.

Each set that could have a match is assigned to one size-bounded block, usually with its near-duplicates,
and probes the other blocks that contain one of its prefix shingles. A block's own sets are the build side,
and sets from other blocks (``is_guest``) are the probe side. Each task joins one block using adaptive prefix
filtering and returns a spanning forest, so no stage materializes all pairs in a component.

A large cluster of near-duplicates spans many blocks, which would all probe each other. To keep the cost
linear, one representative set probes the cluster's blocks first. Sets connected by that pass skip further
probing, and only the rest are sent to other blocks. No match between different components is missed.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from examlake.llm.columns import explode_range
from examlake.llm.jaccard.prefixes import (
    LINK_SCHEMA,
    PROFILE_SCHEMA,
    PrefixScheme,
    join_blocks,
)
from examlake.llm.jaccard.shingles import count_shingles
from examlake.llm.memory import with_memory_release
from examlake.operators.components import find_connected_components
from examlake.operators.joins import lookup_join
from examlake.runtime import release_shuffles, write_through

BLOCK_SHINGLES = 1 << 18
# Small sets count as this many shingles, which bounds the number of sets in a block.
MIN_SET_WEIGHT = 256
# A block with more cross-block probes than this is replicated across several tasks.
GUESTS_PER_TASK = 20_000


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Words are split on ASCII whitespace, and A-Z are lowercased. Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the minimum id in the connected component. ``count_links`` adds
    ``n_links``, the number of other rows that the row matches. This verifies every matching pair of distinct
    texts, so the cost is quadratic in cluster size. ``block_shingles`` only affects the execution plan.

    A text with fewer than ``width`` words has one shingle. A null or blank text has no shingles or matches. Rows
    with duplicate ids are each matched on their own text. Rows with null ids are matched too, but never supply
    the ``component_id``, which is null if every id in the component is null. Other columns are ignored.
    """
    doc_components = _assign_document_components(
        docs, threshold, width, count_links, block_shingles
    )
    min_ids = doc_components.groupBy("class").agg(F.min("doc_id").alias("least_id"))
    has_words = col("n_shingles") > 0
    component_id = when(has_words, col("least_id")).otherwise(col("doc_id"))
    columns = ["doc_id", "n_shingles", component_id.alias("component_id")]
    if count_links:
        columns.append(when(has_words, col("n_links")).otherwise(0).alias("n_links"))
    return lookup_join(doc_components, min_ids, ["class"]).select(*columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`jaccard_join` component, with all its columns.

    Null ids sort last, and ties are broken by a hash of the row. Texts without words are not treated as
    duplicates of each other, but rows with the same id and text are still deduplicated.
    """
    doc_components = _assign_document_components(
        docs, threshold, width, False, BLOCK_SHINGLES
    )
    empty_doc_key = when(col("n_shingles") == 0, struct("doc_id", "text_hash"))
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "text_hash"))
    canonical_docs = (
        doc_components.groupBy("class", empty_doc_key)
        .agg(first_doc.alias("first"))
        .select("first.doc_id", "first.text_hash")
    )

    # Use plain, non-null keys so that the join and the window can share one shuffle.
    id_columns = [
        isnull("doc_id").alias("no_id"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
    ]
    join_keys = ["no_id", "id", "text_hash"]
    wrapped = docs.select(
        *id_columns, xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated = wrapped.withColumn("position", row_number).where("position = 1")
    return deduplicated.join(
        canonical_docs.select(*id_columns, "text_hash"), join_keys, "left_semi"
    ).select("row.*")


def _assign_document_components(
    docs: DataFrame,
    threshold: float,
    width: int,
    count_links: bool,
    block_shingles: int,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles`` and ``class``, which identifies its component."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width at least 1."
        )
    scheme = PrefixScheme(Fraction(threshold).limit_denominator(1_000_000))
    members, sets = count_shingles(
        docs, width, scheme.profile, from_arrow_schema(PROFILE_SCHEMA)
    )
    sets = write_through(
        sets.withColumns({"node": monotonically_increasing_id(), "copies": lit(1)})
    )
    release_shuffles(docs.sparkSession)
    placed = write_through(_assign_blocks(sets, block_shingles))
    labelled = (
        _label_components_and_count_links(members, sets, placed, scheme)
        if count_links
        else _label_components(sets, placed, scheme)
    )
    singleton_key = when(isnull("label"), col("key")).alias("key")
    return lookup_join(members, write_through(labelled), ["key"]).withColumn(
        "class", struct("label", singleton_key)
    )


def _label_components(
    sets: DataFrame, placed: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Label each set with its component in two passes: representative probes, then the remaining probes."""
    first_pass = write_through(
        _merge_labels(
            placed, _compare(sets, placed, _plan_initial_probes(placed), scheme)
        )
    )
    edges = _compare(
        sets, first_pass, _plan_remaining_probes(first_pass), scheme, guests_only=True
    )
    return _merge_labels(first_pass, edges).select("key", "label")


def _label_components_and_count_links(
    members: DataFrame, sets: DataFrame, placed: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Return each set's component label and number of matching rows."""
    doc_counts = members.groupBy("key").agg(count("*").alias("copies"))
    postings = _build_postings(placed)
    probes = _find_cross_block_probes(postings.where("is_leading"), postings)
    weighted_sets = lookup_join(sets.drop("copies"), doc_counts, ["key"])
    matches = write_through(
        _compare(weighted_sets, placed, probes, scheme, exhaustive=True)
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = lookup_join(
        _merge_labels(placed, matches), link_counts, ["node"]
    ).select("key", "label", "links")
    return lookup_join(doc_counts, labelled, ["key"]).selectExpr(
        "key", "label", "copies - 1 + coalesce(links, 0) AS n_links"
    )


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Bucket sets by their minimum shingle hash, which near-duplicates tend to share, and split oversized buckets."""
    weight = greatest("size", lit(MIN_SET_WEIGHT))
    n_buckets = math.ceil(
        2 * (sets.agg(F.sum(weight)).first()[0] or 1) / block_shingles
    )
    bucketed = sets.drop("shingles").withColumn("cell", pmod("anchor", lit(n_buckets)))
    split_counts = bucketed.groupBy("cell").agg(
        ceil(F.sum(weight) / block_shingles).alias("parts")
    )
    block = col("cell") + n_buckets * pmod(xxhash64("key"), col("parts"))
    return (
        lookup_join(bucketed, split_counts, ["cell"])
        .withColumns({"block": block, "label": col("node")})
        .drop("cell", "parts")
    )


def _build_postings(placed: DataFrame) -> DataFrame:
    postings = placed.select("*", posexplode("prefix").alias("position", "shingle"))
    return postings.withColumn("is_leading", col("position") < col("n_leading")).drop(
        "prefix"
    )


def _plan_initial_probes(placed: DataFrame) -> DataFrame:
    """Plan one probe per block and anchor, from the set that most often ranks top by typicality for its shingles."""
    most_typical = F.max(struct("typicality", "node", "prefix")).alias("typical")
    representatives = (
        placed.groupBy("block", "anchor").agg(most_typical).select("block", "typical.*")
    )
    postings = representatives.select(
        "block", "node", "typicality", explode("prefix").alias("shingle")
    )
    top_per_shingle = postings.groupBy("shingle").agg(
        max_by("node", "typicality").alias("scout"),
        (F.min("block") < F.max("block")).alias("is_spread"),
    )
    candidates = lookup_join(
        postings, top_per_shingle.where("is_spread"), ["shingle"], "inner"
    )
    probes = candidates.groupBy("block", "node").agg(
        mode("scout", deterministic=True).alias("scout")
    )
    return probes.where("scout <> node").selectExpr(
        "scout AS node", "scout AS label", "block"
    )


def _plan_remaining_probes(placed: DataFrame) -> DataFrame:
    """Plan probes that cover every candidate pair of sets from different components.

    Such pairs share a shingle in the leading prefix of one set. Each shingle's largest component sends no probes.
    """
    postings = _build_postings(placed).select(
        "shingle", "node", "label", "block", "is_leading"
    )
    component_counts = postings.groupBy("shingle", "label").agg(
        count("*").alias("holders"), F.max("is_leading").alias("leads")
    )
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(struct("holders", "label"))["label"].alias("largest"),
        ((count("*") > 1) & F.max("leads")).alias("is_contested"),
    )
    postings = write_through(
        lookup_join(postings, shingle_stats.where("is_contested"), ["shingle"], "inner")
    )
    other_components = postings.where("label <> largest")
    largest_component = postings.where("label = largest")
    leading_probes = _find_cross_block_probes(
        other_components.where("is_leading"), postings
    )
    return leading_probes.unionByName(
        _find_cross_block_probes(
            other_components.where("NOT is_leading"),
            largest_component.where("is_leading"),
        )
    )


def _find_cross_block_probes(
    probe_postings: DataFrame, build_postings: DataFrame
) -> DataFrame:
    """For each probe posting, find the other blocks that have a build-side posting for the same shingle."""
    shingle_blocks = build_postings.select(
        "shingle", col("block").alias("host")
    ).distinct()
    matched = lookup_join(
        probe_postings,
        shingle_blocks,
        ["shingle"],
        "inner",
        col("block") != col("host"),
    )
    return matched.select("node", "label", col("host").alias("block"))


def _compare(
    sets: DataFrame,
    placed: DataFrame,
    visits: DataFrame,
    scheme: PrefixScheme,
    guests_only: bool = False,
    exhaustive: bool = False,
) -> DataFrame:
    """Co-partition build and probe rows and join them by block. Build rows are replicated per salt (``lane``)."""
    visits = write_through(visits.distinct())
    salt_counts = visits.groupBy("block").agg(
        ceil(count("*") / GUESTS_PER_TASK).alias("lanes")
    )
    build_side = lookup_join(
        placed, salt_counts, ["block"], "inner" if guests_only else "left"
    ).select(
        "node",
        "label",
        "block",
        lit(0).alias("is_guest"),
        explode_range(coalesce("lanes", lit(1))).alias("lane"),
    )
    probe_side = lookup_join(visits, salt_counts, ["block"]).selectExpr(
        "node", "label", "block", "1 AS is_guest", "pmod(xxhash64(node), lanes) AS lane"
    )
    task_columns = {
        "task": expr("shiftleft(lane, 40) + block"),
        "is_self_join": expr(f"lane = 0 AND {not guests_only}"),
    }
    task_assignments = (
        build_side.unionByName(probe_side)
        .withColumns(task_columns)
        .drop("block", "lane")
    )
    return (
        task_assignments.join(
            sets.select("node", "size", "level", "copies", "shingles"), "node"
        )
        .repartition("task")
        .sortWithinPartitions("task", "is_guest", "node")
        .mapInArrow(
            with_memory_release(
                partial(join_blocks, scheme=scheme, exhaustive=exhaustive)
            ),
            from_arrow_schema(LINK_SCHEMA),
        )
    )


def _merge_labels(placed: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each label with the minimum label in its connected component of ``edges``."""
    components = find_connected_components(
        edges.where("other IS NOT NULL"), ("node", "other")
    )
    merged = lookup_join(
        placed, components.select(col("member").alias("label"), "group_id"), ["label"]
    )
    return merged.withColumn("label", coalesce("group_id", "label")).drop("group_id")
