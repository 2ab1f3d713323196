"""Feature extraction for findings: length, entropy, character transitions, dictionary coverage, path and context."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise

from examlake.llm.secrets.candidates import Finding

# Common English, source code and placeholder words, which typically make up identifiers and placeholders.
DICTIONARY = """
    access account add admin api app array async auth base batch body buffer build cache call change check class
    client code config connection content context count create data database date debug default delete demo dev
    docs dummy element email enter env environ error event example factory fake false field file filter find
    format from function get group handler header hello here hidden home host http image import index info input
    insert instance item java json key label lib list load local log login main manager map message model module
    name new node none null number object old only option output package page param parse pass password path
    placeholder private process project property provider public query read redacted release remove replace report
    request required resource response result sample secret self server service session set setting source src
    static status store stream string system table test text the this time todo token true type undefined update
    url user util value var version view web with word write your
""".split()

CONTEXT_WORDS = 4
# Rarer words get no weight, since it would only memorize the labels of their few findings (target leakage).
MIN_WORD_COUNT = 8

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _get_context_words(finding: Finding) -> tuple[list[str], list[str]]:
    """Return the context words before and after the value, nearest first."""
    return (
        _split_words(finding.before)[: -CONTEXT_WORDS - 1 : -1],
        _split_words(finding.after)[:CONTEXT_WORDS],
    )


def _compute_log_odds(
    word_lists: Iterable[list[str]], labels: Sequence[bool]
) -> dict[str, float]:
    """Return each word's smoothed, class-balanced log-odds of occurring with real secrets versus false positives."""
    counts = {True: Counter(), False: Counter()}
    for words, label in zip(word_lists, labels, strict=True):
        counts[label].update(set(words))
    prior = (sum(labels) + 1) / (len(labels) + 2)
    return {
        word: math.log(
            (counts[True][word] / prior + 4) / (counts[False][word] / (1 - prior) + 4)
        )
        for word, count in (counts[True] + counts[False]).items()
        if count >= MIN_WORD_COUNT
    }


def _character_class(character: str) -> int:
    return (
        0
        if character.islower()
        else 1 if character.isupper() else 2 if character.isdigit() else 3
    )


def _transition_frequencies(value: str) -> list[float]:
    """Return the relative frequencies of 18 character transition types.

    The first 16 are transitions between lowercase, uppercase, digit and other characters. The last two are
    repeated characters and consecutive ascending code points.
    """
    counts = [0] * 18
    for (first, second), count in Counter(pairwise(value)).items():
        counts[4 * _character_class(first) + _character_class(second)] += count
        if 0 <= (delta := ord(second) - ord(first)) <= 1:
            counts[16 + delta] += count
    return [count / max(len(value) - 1, 1) for count in counts]


def _entropy(value: str) -> float:
    return sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )


class FeatureExtractor:
    """Converts findings to feature vectors. Weights for path and context words are learned from the labels."""

    def __init__(
        self,
        findings: Sequence[Finding],
        labels: Sequence[bool],
        dictionary: Sequence[str] = DICTIONARY,
    ):
        self._known_words = re.compile(
            "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
        )
        self._path_odds = _compute_log_odds(
            (_split_words(finding.path) for finding in findings), labels
        )
        self._word_odds = _compute_log_odds(
            (before + after for before, after in map(_get_context_words, findings)),
            labels,
        )

    def __call__(self, finding: Finding) -> list[float]:
        value = finding.value
        coverage = sum(map(len, self._known_words.findall(value.lower()))) / max(
            len(value), 1
        )
        path_score = sum(
            self._path_odds.get(word, 0.0) for word in _split_words(finding.path)
        )
        before_scores, after_scores = (
            [
                self._word_odds.get(word, 0.0) / distance
                for distance, word in enumerate(words, 1)
            ]
            for words in _get_context_words(finding)
        )
        context_features = [
            sum(before_scores[:1]),
            sum(before_scores),
            sum(after_scores),
        ]
        return [
            len(value),
            _entropy(value),
            *_transition_frequencies(value),
            coverage,
            path_score,
            *context_features,
        ]
