"""Tests the license scan against a brute-force reference that runs every rule and compares all pairs of matches."""

import re
from random import Random

import pytest

from examlake.llm import queries
from examlake.llm.licenses.rules import CONFIDENCE, RULES, Rule
from examlake.llm.licenses.scan import scan_licenses
from tests.building import make_df
from tests.llm.building import (
    DOCUMENTS,
    by_id,
    make_documents_df,
    plan_uses_operator,
    with_conflicting_columns,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "CC BY-NC-SA": ["cc-by-nc-sa"],
    "cc-by": ["cc-by"],
    'Licensed under the Apache License, Version 2.0 (the "License")': ["apache-2.0"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either "
    "version 2 of the License": ["gpl-2.0"],
    "GNU Lesser General Public Licence v3": ["lgpl-3.0"],
    "See https://creativecommons.org/licenses/by-sa/4.0/. Code: MIT License": [
        "cc-by-sa",
        "mit",
    ],
    "© 2026. Tous droits réservés.": ["all-rights-reserved"],
    "Komm mit, submit license forms by Monday, acc by, émit license": [],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def example(rule: Rule, rng: Random) -> str:
    """Generate a random text that matches the rule."""

    def expand_group(group: re.Match) -> str:
        n_repeats = (
            rng.randint(int(group[2]), int(group[3]))
            if group[2]
            else rng.randint(0 if group[4] else 1, 1)
        )
        return "".join(rng.choice(group[1].split("|")) for _ in range(n_repeats))

    text = re.sub(
        r"\(\?:([^()]*)\)(?:\{(\d+),(\d+)\})?(\?)?", expand_group, rule.pattern
    )
    text = re.sub(r"\[(.)[^]]*\]", r"\1", text).replace(r"\w+", "any")
    return re.sub(r"(.)\?", lambda match: rng.choice(["", match[1]]), text)


def find_licenses_brute_force(text: str) -> list[tuple]:
    normalized_text = f" {' '.join(split_words(text))} "
    matches = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f" {rule.pattern}(?= )", normalized_text):
            start, end = (
                normalized_text.count(" ", 0, offset) for offset in match.span()
            )
            matches.append((start, end, rule_index, CONFIDENCE[rule.kind]))

    def is_suppressed(start, end, rule_index, confidence):
        return any(
            (a < end and start < b and other_confidence > confidence)
            or (
                a <= start
                and end <= b
                and other_confidence == confidence
                and (b - a, rule_index) > (end - start, other_index)
            )
            for a, b, other_index, other_confidence in matches
        )

    return [
        (*match[:2], RULES[match[2]].label, is_suppressed(*match))
        for match in sorted(matches)
    ]


def test_every_rule_fires_and_overlap_resolution_matches_brute_force(spark):
    rng = Random(1)
    examples = [example(rule, rng) for rule in RULES for _ in range(2)]
    combined_examples = [
        ", ".join(rng.choices(examples, k=6)).upper().replace("É", "é")
        for _ in range(150)
    ]
    rows = by_id(scan_licenses(make_documents_df(spark, examples + combined_examples)))
    assert len(RULES) > 250
    for row in rows:
        actual = [
            (match["start"], match["end"], match["label"], match["suppressed"])
            for match in row["detections"]
        ]
        assert actual == find_licenses_brute_force(row["text"]), row["text"]
    for rule, row in zip(RULES, rows[: len(examples) : 2], strict=True):
        assert (rule.label, rule.kind) in [
            (match["label"], match["kind"]) for match in row["detections"]
        ], rule


def test_most_specific_rule_determines_license(spark):
    rows = by_id(scan_licenses(make_documents_df(spark, list(NOTICES))))
    assert {row["text"]: row["licenses"] for row in rows} == NOTICES


def test_custom_rules_and_tie_breaking(spark):
    rules = [
        Rule("first", "name", "a b"),
        Rule("second", "name", "a b"),
        Rule("overlapping", "name", "b c"),
    ]
    rules += [Rule("long", "tag", r"x(?: \w+){1,60} y")]
    rows = by_id(
        scan_licenses(
            make_documents_df(spark, ["a b c", "x" + " a b" * 25 + " y b c"]), rules
        )
    )
    expected = [(["first", "overlapping"], 0.6), (["long", "overlapping"], 1.0)]
    assert [(row["licenses"], row["score"]) for row in rows] == expected


def test_keywords_include_only_required_words():
    assert Rule(
        "x", "name", r"(?:longest )?gpl(?: version)? v?2 (?:either|neither) license"
    ).keywords == ["gpl"]
    with pytest.raises(ValueError, match="outside all alternatives"):
        Rule("x", "name", "one two|three four").keywords


def test_handles_edge_case_rows(spark):
    texts = [
        (None, "cc by"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (3, "?!"),
        (4, "MIT License " * 40_000 + "GPLv3"),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    result_df = scan_licenses(
        with_conflicting_columns(
            make_df(spark, DOCUMENTS, rows), "score Licenses start"
        ).repartition(2)
    )
    expected = [
        (2, 1, ["cc-by"], 0.4),
        *[(0, 0, [], 0.0)] * 4,
        (80_001, 40_001, ["gpl-3.0", "mit"], 0.8),
    ]
    assert [
        (r["n_words"], len(r["detections"]), r["licenses"], r["score"])
        for r in by_id(result_df)
    ] == expected
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_labels_match_phrase_search(spark, corpus_dir, corpus):
    phrase_labels = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    result_df = queries.license_labels(spark, corpus_dir)
    assert not plan_uses_operator(result_df, "Python", "Arrow", "Pandas", "Join")
    for doc, row in zip(corpus, by_id(result_df), strict=True):
        tokens = split_words(doc["text"])
        ngrams = (
            (start, " ".join(tokens[start : start + length]))
            for start in range(len(tokens))
            for length in (2, 4)
        )
        matches = {
            (start, phrase_labels[ngram])
            for start, ngram in ngrams
            if ngram in phrase_labels
        }
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        expected = [
            len(tokens),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        ]
        assert list(row.values())[1:6] == expected
        assert set(labels) <= set(row["labels"].split(","))
        assert ("cc-by-nc-4.0" in row["labels"]) == ("cc by nc 4 0" in " ".join(tokens))
