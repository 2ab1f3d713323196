"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed character n-grams.
A classifier that only has to separate Spanish from Portuguese can concentrate its weights on
the few n-grams that distinguish them (Goutte, Léger and Carpuat, 2014).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    struct,
    xxhash64,
)

from examlake.llm.columns import array_literal, sanitize_utf8, with_struct_fields
from examlake.runtime import write_through

UNDETERMINED = "und"

# ISO 639-1 codes by family. Unlisted labels are grouped into the "other" family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "uralic": "et fi hu",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "semitic": "am ar he mt ti",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
    "bantu": "rw sn sw xh zu",
}

# Together with the sample size, this bounds the training data and the model: at most 32,640 pairs of 32 KB each.
MAX_LANGUAGES = 256
FEATURE_BITS = 13
MAX_NGRAM_LENGTH = 4
# The first two lengths cover titles and one-liners, where a model trained only on full texts would be unreliable.
EXCERPT_WORDS = (1, 3, 12)
SLACK_COST = 2.0
MAX_EPOCHS = 20
# Sigmoid slope that maps a margin to a score: 0.5 at the decision boundary and 0.98 at the target margin.
SCORE_SLOPE = 4.0

_LETTER = regex.compile(r"\p{L}")
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_BYTES = 1 << 20


def features(text: str) -> np.ndarray:
    """Return a unit vector of the square roots of the full text's hashed byte n-gram frequencies."""
    data = np.frombuffer(
        f" {text.lower()} ".encode().translate(_ASCII_LETTERS_ONLY), np.uint8
    )
    keep_mask = data != 0x20
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    data = data[keep_mask]
    counts = np.zeros(1 << FEATURE_BITS, np.float32)
    for start in range(0, len(data), _WINDOW_BYTES):
        window = data[start : start + _WINDOW_BYTES + MAX_NGRAM_LENGTH - 1].astype(
            np.uint32
        )
        ngram_hashes = [window * _HASH_MULTIPLIER]
        for length in range(1, MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + window[length:]) * _HASH_MULTIPLIER
            )
        feature_indices = np.concatenate(
            [hashes[:_WINDOW_BYTES] for hashes in ngram_hashes]
        ) >> np.uint32(32 - FEATURE_BITS)
        counts += np.bincount(feature_indices, minlength=len(counts))
    return np.sqrt(counts / counts.sum())


def fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss using dual coordinate descent (Hsieh et al., 2008).

    ``examples`` are sparse unit vectors as (indices, values). Class weights are balanced.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    ridge_terms = (class_sizes / (SLACK_COST * len(labels))).tolist()
    labels = labels.tolist()
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            indices, values = examples[i]
            gradient = (
                labels[i] * float(weights.take(indices) @ values)
                - 1
                + ridge_terms[i] * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + ridge_terms[i])):
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < 0.05:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of ``classes``, in ``combinations`` order. Positive margins favour the first class."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, vector: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a score from its minimum margin. Ties go to the higher minimum."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        votes = dict.fromkeys(self.classes, 0)
        min_margins = dict.fromkeys(self.classes, np.inf)
        margins = (self.weights @ vector).tolist()
        for (first, second), margin in zip(
            combinations(self.classes, 2), margins, strict=True
        ):
            votes[first if margin >= 0 else second] += 1
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        predicted_class = max(
            self.classes, key=lambda name: (votes[name], min_margins[name])
        )
        return (
            predicted_class,
            float(1 + np.tanh(SCORE_SLOPE * min_margins[predicted_class] / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with one family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str, str | None, float]:
        """Return the predicted language, its family and a confidence score from 0 to 1."""
        if not self.languages or text is None or not _LETTER.search(text):
            return UNDETERMINED, None, 0.0
        vector = features(text)
        family, family_score = self.families.decide(vector)
        language, language_score = self.languages[family].decide(vector)
        return language, family, family_score * language_score


def fit_language_model(
    labelled_docs: DataFrame,
    per_class: int = 1000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    Each SVM is fitted in its own task, on at most ``per_class`` full texts from each of its two classes.
    Sampling is based on a hash of the text, so it is independent of row order and duplicates count once.
    """
    sample = write_through(_sample_per_language(labelled_docs, per_class))
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family = defaultdict(list)
    for language in sorted(
        row.lang for row in sample.select("lang").distinct().collect()
    ):
        languages_by_family[
            family_by_code.get(regex.split("[-_]", language.lower())[0], "other")
        ].append(language)

    family_pairs = [
        (languages_by_family[first], languages_by_family[second])
        for first, second in combinations(languages_by_family, 2)
    ]
    language_pairs = [
        ([first], [second])
        for languages in languages_by_family.values()
        for first, second in combinations(languages, 2)
    ]
    fitted_weights = iter(
        _fit_pairwise_svms(sample, family_pairs + language_pairs, per_class)
    )

    def build_classifier(classes: list[str]) -> OneVsOneClassifier:
        return OneVsOneClassifier(
            classes, np.array([next(fitted_weights) for _ in combinations(classes, 2)])
        )

    return LanguageModel(
        build_classifier(list(languages_by_family)),
        {
            family: build_classifier(languages)
            for family, languages in languages_by_family.items()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_family`` and ``score``, predicted from the full ``text`` without a shuffle.

    If the text is null or has no letters, or the model is empty, the row gets ``und``, a null family and a
    score of 0. Duplicate rows are preserved, and existing columns with these three names are overwritten.
    """
    result_type = pa.struct(
        {"lang_pred": pa.string(), "lang_family": pa.string(), "score": pa.float64()}
    )

    @arrow_udf("lang_pred string, lang_family string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(text.as_py()) for text in texts], result_type)

    return with_struct_fields(docs, predict(sanitize_utf8()))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    An empty model cannot score texts, so it keeps every row whose text contains a letter.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _has_letter() -> Column:
    return col("text").rlike(_LETTER.pattern)


def _sample_per_language(labelled_docs: DataFrame, per_class: int) -> DataFrame:
    """Sample up to ``per_class`` distinct texts per language, numbered in ``position``.

    Rows are prefiltered by hash to keep the shuffle small.
    """
    valid_docs = labelled_docs.select(sanitize_utf8("lang"), sanitize_utf8()).filter(
        isnotnull("lang") & _has_letter()
    )
    sample_hash = pmod(xxhash64("text"), lit(1 << 53))
    class_sizes = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct(sample_hash))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different labels.")
    thresholds = [
        {"key": language, "value": 2 * per_class / max(size, 1) * (1 << 53)}
        for language, size in class_sizes
    ]
    threshold_by_language = map_from_entries(
        array_literal(thresholds, "array<struct<key string, value double>>")
    )
    sampled = valid_docs.filter(
        sample_hash < threshold_by_language[col("lang")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(sample_hash))
    return sampled.withColumn("position", row_number).filter(
        col("position") <= per_class
    )


def _fit_pairwise_svms(
    sample: DataFrame, class_pairs: list[tuple[list[str], list[str]]], per_class: int
) -> list[np.ndarray]:
    """Fit one weight vector per class pair. Each class is a list of languages that split its sample quota equally."""
    assignments = [
        {
            "duel": pair_id,
            "lang": language,
            "sign": sign,
            "quota": max(per_class // len(languages), 1),
        }
        for pair_id, class_pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), class_pair, strict=True)
        for language in languages
    ]
    assignments_array = array_literal(
        assignments, "array<struct<duel long, lang string, sign long, quota long>>"
    )
    training_data = sample.join(
        sample.sparkSession.range(1).select(inline(assignments_array)), "lang"
    ).filter("position <= quota")
    weight_rows = (
        training_data.groupBy("duel")
        .applyInArrow(_fit_pairwise_svm, "duel long, weights binary")
        .collect()
    )
    return [np.frombuffer(row.weights, np.float32) for row in sorted(weight_rows)]


def _fit_pairwise_svm(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("lang", "ascending"), ("position", "ascending")])
    rng, examples = np.random.default_rng(0), []
    for text in rows["text"].to_pylist():
        words = text.split()
        starts = rng.integers(len(words), size=len(EXCERPT_WORDS))
        excerpts = (
            " ".join(words[start : start + n])
            for start, n in zip(starts, EXCERPT_WORDS, strict=True)
        )
        for vector in map(features, (text, *excerpts)):
            indices = np.flatnonzero(vector > 0)
            examples.append((indices, vector[indices]))
    weights = fit_svm(
        examples, np.repeat(rows["sign"].to_numpy(), 1 + len(EXCERPT_WORDS))
    )
    return pa.table({"duel": rows["duel"][:1], "weights": [weights.tobytes()]})
