"""URL allowlists and blocklists, applied with Bloom filter cascades instead of a join.

A Bloom filter of the rule keys has false positives, but every lookup key comes from the corpus and is
known in advance. A second filter can therefore store those false positives, a third the rule keys that
are false positives of the second, and so on until none remain (Larisch et al., "CRLite", 2017).
Lookups are exact for that corpus, at a few bytes per rule. Only built-in Spark SQL functions are used.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    getbit,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from examlake.llm.columns import evaluate_once, array_literal, with_struct_fields
from examlake.runtime import write_through

# Each level is sent to the executors in the query plan. This limit is 32 MB, enough for about ten million rules.
MAX_LEVEL_BITS = 1 << 28
MAX_LEVELS = 64
# Caps the lookups per URL: one for each distinct rule shape (host label count, path length).
MAX_RULE_SHAPES = 10_000
DEEP_LEVEL_ERROR = 0.05

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter in a cascade. Each level has its own hash ``seed``, so false positives are independent."""

    seed: int
    n_hashes: int
    words: list[int]

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, error_rate: float, seed: int
    ) -> "BloomLevel":
        """Build a filter from the ``key`` column on the executors, collecting only the aggregated 64-bit words."""
        n_words = math.ceil(-n_keys * math.log(error_rate) / math.log(2) ** 2 / 64)
        if 64 * n_words > MAX_LEVEL_BITS:
            raise ValueError(
                f"{n_keys} keys don't fit in one filter. Split the list and apply its parts in turn."
            )
        level = cls(seed, max(round(-math.log2(error_rate)), 1), [0] * n_words)
        bits = keys.select(
            explode(
                transform(level._hashes(), lambda i: level._bit(col("key"), i))
            ).alias("bit")
        )
        words = bits.groupBy(shiftright("bit", 6)).agg(
            expr("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        for index, word in words.collect():
            level.words[index] = word
        return level

    def _hashes(self) -> Column:
        return sequence(lit(1), lit(self.n_hashes))

    def _bit(self, key: Column, hash_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed), hash_index, key), lit(64 * len(self.words))
        ).cast("int")

    def might_contain(self, key: Column) -> Column:
        """Test whether ``key`` may be in this level. False positives are possible, but false negatives are not."""
        words = array_literal(self.words, "array<long>")

        def is_bit_set(hash_index: Column) -> Column:
            bit = self._bit(key, hash_index)
            return getbit(words[shiftright(bit, 6)], bit % 64) == 1

        return forall(self._hashes(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter of the members, followed by filters that each store the previous level's false positives."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade that is exact for every ``key`` in either input. Duplicate and null keys are ignored.

        The first level is sized to produce about as many false positives as there are members, so the cascade
        grows linearly with the member count and only logarithmically with the size of the universe.
        """
        included = write_through(members.select("key").dropna().distinct())
        universe = universe.select("key").dropna()
        if not (n_members := included.count()):
            return cls(())
        n_universe = universe.agg(approx_count_distinct("key")).first()[0]
        levels = [
            BloomLevel.build(
                included,
                n_members,
                min(n_members / (n_universe + 1), DEEP_LEVEL_ERROR),
                0,
            )
        ]

        positives = universe.filter(levels[0].might_contain(col("key"))).withColumn(
            "is_member", lit(False)
        )
        combined = positives.unionByName(included.withColumn("is_member", lit(True)))
        false_positives = (
            combined.groupBy("key")
            .agg(F.max("is_member").alias("is_member"))
            .filter("NOT is_member")
            .select("key")
        )
        while n_false_positives := (
            false_positives := write_through(false_positives)
        ).count():
            if len(levels) == MAX_LEVELS:
                raise RuntimeError("The cascade doesn't converge.")
            levels.append(
                BloomLevel.build(
                    false_positives, n_false_positives, DEEP_LEVEL_ERROR, len(levels)
                )
            )
            included, false_positives = false_positives, included.filter(
                levels[-1].might_contain(col("key"))
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The result may be wrong for keys outside the universe."""
        return reduce(
            lambda acc, level: level.might_contain(key) & ~acc,
            reversed(self.levels),
            lit(False),
        )


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_url_parts(url: Column) -> Column:
    """Return a struct of the lowercased ``host`` after the first ``://`` and the ``path``.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return struct(_lower_ascii(host).alias("host"), path.alias("path"))


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` based on each row's ``url``, without shuffling the rows.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest match takes precedence, with ties broken
    by the longer host. ``rule`` is the matched rule's host and path. If nothing matches, ``rule`` is null and the
    verdict is ``default``.

    ``pages`` is read more than once and must return the same URLs each time, or the cascade is no longer exact.

    A null URL has an empty host and path. A null rule path is treated as empty, and non-empty rule paths get a
    leading slash if it is missing. Rules with no host or an invalid verdict are ignored, and ``block`` takes
    precedence if a rule has both verdicts. Duplicate rows are preserved, and existing columns with the output
    names are overwritten.
    """
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    rules = rules.filter("host <> '' AND verdict IN ('allow', 'block')").select(
        concat(_lower_ascii(col("host")), path).alias("key"),
        struct(
            size(split("host", r"\.")).alias("labels"), length(path).alias("characters")
        ).alias("shape"),
        "verdict",
    )
    shapes = [
        row.shape.asDict()
        for row in rules.select("shape").distinct().limit(MAX_RULE_SHAPES + 1).collect()
    ]
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"The rules have more than {MAX_RULE_SHAPES} combinations of host depth and path length."
        )

    def build_lookup_keys(parts: Column) -> Column:
        """Return the URL's lookup key for each rule shape, as structs that sort by precedence."""

        def truncate_to_shape(shape: Column) -> Column:
            host = call_function(
                "substring_index", parts["host"], lit("."), -shape["labels"]
            )
            key = concat(host, left(parts["path"], shape["characters"]))
            return struct(
                length(key).alias("length"),
                length(host).alias("host_length"),
                key.alias("key"),
            )

        return transform(
            array_literal(shapes, "array<struct<labels int, characters int>>"),
            truncate_to_shape,
        )

    universe = pages.select(
        inline(evaluate_once(extract_url_parts(col("url")), build_lookup_keys))
    )
    rule_cascade = BloomCascade.build(rules, universe)
    block_cascade = BloomCascade.build(rules.filter("verdict = 'block'"), rules)

    def apply_rules(parts: Column) -> Column:
        def build_result(rule: Column) -> Column:
            verdict = (
                when(rule.isNull(), default)
                .when(block_cascade.contains(rule), "block")
                .otherwise("allow")
            )
            host = parts["host"].alias("host")
            path = parts["path"].alias("path")
            return struct(host, path, rule.alias("rule"), verdict.alias("verdict"))

        return evaluate_once(
            array_max(
                F.filter(
                    build_lookup_keys(parts), lambda x: rule_cascade.contains(x["key"])
                )
            )["key"],
            build_result,
        )

    return with_struct_fields(
        pages, evaluate_once(extract_url_parts(col("url")), apply_rules)
    )
