"""Scan tables for secrets in a single pass without a shuffle."""

from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    length,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from examlake.llm.columns import sanitize_utf8, with_struct_fields
from examlake.llm.secrets.candidates import CANDIDATE_PREFILTER_PATTERN, find_candidates
from examlake.llm.secrets.forest import SecretModel

REDACTION_MARKER = "[REDACTED]"
CANDIDATES_PER_BATCH = 4096

_SECRET_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "kind": pa.string(), "score": pa.float64()}
)
_REPORT_TYPE = pa.struct(
    {
        "n_candidates": pa.int64(),
        "secrets": pa.list_(_SECRET_TYPE),
        "redacted_text": pa.string(),
    }
)
_EMPTY_REPORT = (0, [], None)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Scan each ``text`` in full and add ``n_candidates``, ``secrets`` and ``redacted_text``.

    ``path_col`` names the file path column. ``secrets`` lists the candidates scoring at least ``min_score``, with
    ``start`` and ``end`` (zero-based code point offsets), ``kind`` and ``score``. It never includes their values.
    ``redacted_text`` has each secret replaced with ``[REDACTED]`` and is otherwise unchanged.

    A null text has no candidates and stays null, and a null path is treated as empty. Duplicate rows are
    preserved, and existing columns with the output names are overwritten.
    """

    @arrow_udf(from_arrow_type(_REPORT_TYPE))
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        reports = [_EMPTY_REPORT] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, CANDIDATE_PREFILTER_PATTERN)
        ).to_pylist():
            reports[i] = _scan_text(
                texts[i].as_py(), paths[i].as_py() or "", model, min_score
            )
        return pa.array(reports, _REPORT_TYPE)

    scanned = with_struct_fields(docs, scan(sanitize_utf8(), sanitize_utf8(path_col)))
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Redact the secrets that :func:`scan_secrets` detects in ``text``, preserving all rows and columns.

    If an ``n_chars`` column exists, it is recomputed for redacted rows. All other rows are unchanged.
    """
    redacted_text = col("redacted_text")
    redacted_row = col("row").withField("text", redacted_text)
    if dtype := dict(docs.dtypes).get("n_chars"):
        redacted_row = redacted_row.withField(
            "n_chars", length(redacted_text).cast(dtype)
        )
    wrapped = docs.select("text", col(path_col).alias("path"), struct("*").alias("row"))
    output_row = when(size("secrets") > 0, redacted_row).otherwise(col("row"))
    return scan_secrets(wrapped, model, "path", min_score).select(
        inline(array(output_row))
    )


def _scan_text(
    text: str, path: str, model: SecretModel, min_score: float
) -> tuple[int, list[tuple], str | None]:
    """Return the candidate count, the detected secrets and the redacted text (``None`` if unchanged)."""
    candidates, n_candidates, secrets = find_candidates(text, path), 0, []
    while batch := list(islice(candidates, CANDIDATES_PER_BATCH)):
        n_candidates += len(batch)
        scores = model.score([candidate.finding for candidate in batch]).tolist()
        secrets += [
            (start, end, kind, score)
            for (start, end, kind, finding), score in zip(batch, scores, strict=True)
            if score >= min_score and finding.value != REDACTION_MARKER
        ]
    clean_spans = zip(
        [0, *(secret[1] for secret in secrets)],
        [*(secret[0] for secret in secrets), len(text)],
        strict=True,
    )
    return (
        n_candidates,
        secrets,
        (
            REDACTION_MARKER.join(text[start:end] for start, end in clean_spans)
            if secrets
            else None
        ),
    )
