"""License detection, implemented as a single built-in Spark SQL expression per row with no shuffle.

Each text's words are intersected once with the set of all rule keywords. A rule's regex is evaluated only if
all of its keywords are present, so the cost is nearly independent of the number of rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    ceil,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    get,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from examlake.llm.columns import (
    evaluate_once,
    array_literal,
    text_or_empty,
    with_struct_fields,
)
from examlake.llm.licenses.rules import CONFIDENCE, RULES, Rule

# Tokenizes lower-cased text. Java matches this character class ten times faster than a negated class of separators.
WORD_PATTERN = r"[a-z0-9\P{ASCII}]+"

_RULE_SCHEMA = "number int, label string, kind string, confidence double, keywords array<string>, regex string"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each row's full ``text`` and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    ``detections`` lists every match in text order, with its zero-based word span ``[start, end)`` and its rule's
    ``label``, ``kind`` and ``confidence``. A match is ``suppressed`` if it overlaps a higher-priority match or is
    contained in one of equal priority; for identical spans, the earlier rule takes precedence. ``licenses`` holds
    the sorted distinct labels of unsuppressed matches, and ``score`` their highest confidence (0 if there are none).

    Null text is treated as empty. Duplicate rows are preserved, and existing output columns are overwritten.
    """

    def build_scan_result(words: Column) -> Column:
        def summarize(detections: Column) -> Column:
            unsuppressed = F.filter(
                detections, lambda detection: ~detection["suppressed"]
            )
            return struct(
                size(words).cast("long").alias("n_words"),
                detections.alias("detections"),
                sort_array(array_distinct(unsuppressed["label"])).alias("licenses"),
                coalesce(array_max(unsuppressed["confidence"]), lit(0.0)).alias(
                    "score"
                ),
            )

        matches = evaluate_once(
            _select_candidate_rules(words, rules),
            lambda candidates: _find_matches(words, candidates),
        )
        return evaluate_once(
            evaluate_once(matches, _flag_suppressed_matches), summarize
        )

    return with_struct_fields(
        docs,
        evaluate_once(
            regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0),
            build_scan_result,
        ),
    )


def _select_candidate_rules(words: Column, rules: Sequence[Rule]) -> Column:
    rule_records = [
        {"number": rule_index, "confidence": CONFIDENCE[rule.kind]}
        | {name: getattr(rule, name) for name in ("label", "kind", "keywords", "regex")}
        for rule_index, rule in enumerate(rules)
    ]
    keywords = array_literal(
        sorted({word for rule in rule_records for word in rule["keywords"]}),
        "array<string>",
    )

    def filter_rules(found_keywords: Column) -> Column:
        return F.filter(
            array_literal(rule_records, f"array<struct<{_RULE_SCHEMA}>>"),
            lambda rule: forall(
                rule["keywords"],
                lambda keyword: array_contains(found_keywords, keyword),
            ),
        )

    return evaluate_once(array_intersect(words, keywords), filter_rules)


def _find_matches(words: Column, rules: Column) -> Column:
    """Return all matches sorted by start. Words are prefixed with their index so spans can be parsed from matches."""
    indexed_text = array_join(
        transform(words, lambda word, i: concat(lit("<"), i, lit(">"), word)), ""
    )

    def parse_match(match: Column, rule: Column) -> Column:
        start = substring(substring_index(match, ">", 1), 2, 10).cast("long")
        end = substring_index(substring_index(match, "<", -1), ">", 1).cast("long") + 1
        rule_fields = (
            rule[name].alias(name) for name in ("number", "label", "kind", "confidence")
        )
        return struct(start.alias("start"), end.alias("end"), *rule_fields)

    def search(text: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            return transform(
                regexp_extract_all(text, rule["regex"], 0),
                lambda match: parse_match(match, rule),
            )

        return sort_array(flatten(transform(rules, match_rule)))

    return evaluate_once(when(size(rules) > 0, concat(indexed_text, lit("<"))), search)


def _overrides(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    wins_tie = (other["confidence"] == match["confidence"]) & (
        is_longer | (other["number"] < match["number"])
    )
    return overlaps & (other["confidence"] > match["confidence"]) | contains & wins_tie


def _flag_suppressed_matches(matches: Column) -> Column:
    """Add a ``suppressed`` flag, comparing each match only within a window wide enough to cover every overlap."""

    def has_no_overlap(offset: Column) -> Column:
        return (
            size(
                F.filter(
                    matches,
                    lambda match, i: get(matches, i + offset)["start"] < match["end"],
                )
            )
            == 0
        )

    def flag_matches(radius: Column) -> Column:
        def flag_match(match: Column, index: Column) -> Column:
            neighbours = F.slice(
                matches, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            is_suppressed = exists(neighbours, lambda other: _overrides(other, match))
            return match.withField("suppressed", is_suppressed).dropFields("number")

        return transform(matches, flag_match)

    doubling_steps = sequence(lit(0), ceil(log2(size(matches) + 1)))
    return evaluate_once(
        aggregate(
            doubling_steps,
            lit(1),
            lambda n, _: when(has_no_overlap(n), n).otherwise(2 * n),
        ),
        flag_matches,
    )
