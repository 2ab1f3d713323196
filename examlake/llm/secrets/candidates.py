"""High-recall regex patterns for candidate secrets. The model filters out false positives afterwards."""

import re
from collections.abc import Iterator
from typing import NamedTuple

CONTEXT_CHARACTERS = 60

# Published key formats of selected providers.
PROVIDER_KEYS = (
    r"A[KS]IA[0-9A-Z]{16}",
    r"gh[oprsu]_[0-9A-Za-z]{30,}",
    r"github_pat_\w{40,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-[0-9A-Za-z-]{10,}",
    r"[rs]k_live_[0-9A-Za-z]{16,}",
    r"AIza[\w-]{35}",
    r"eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}",
)

_TOKEN_CHARACTER = r"[\w+/-]"
_NOT_WORDLIKE = "(?:[0-9]|[a-z][A-Z])"
_PROVIDER_KEY = "|".join(PROVIDER_KEYS)
_SECRET_NAME = r"(?i:passw(?:or)?d|pwd|secret|token|key|credential)\w{0,20}[\"']?[ \t]{0,8}(?:=>|:=|[=:])[ \t]{0,8}"
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADERS = r"\r?\n(?:[A-Z][\w-]{2,20}: [^\n]*\n){1,8}"
_SELF_DESCRIBING = "|".join(
    (
        rf"(?P<private_key>-----BEGIN {_KEY_LABEL}(?:{_KEY_HEADERS})?[\w+/=\s\\]+-----END {_KEY_LABEL})",
        r"://[^\s:/@]*:(?P<url_password>[^\s@/]+(?:@[\w!$%*+.-]+)+|[^\s@/]{3,})@",
        rf"\b(?P<provider_key>{_PROVIDER_KEY})",
    )
)
# Delimiters such as commas are part of a quoted value. Stopping at one would leave the rest unredacted.
_QUOTED_VALUE = "|".join(
    rf"(?<={quote})(?:[^\s{quote}\\]|\\\S){{6,}}+(?={quote})" for quote in "\"'"
)
_ASSIGNED_VALUE = rf"{_SECRET_NAME}[\"']?(?P<assigned_value>{_QUOTED_VALUE}|[^\s\"',;-][^\s\"',;]{{5,}})"
_SETTING_NAME = rf"[\w-]*?{_SECRET_NAME}[^\s=]"
_OPAQUE_TOKEN = (
    rf"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}{{20}})(?={_TOKEN_CHARACTER}*?{_NOT_WORDLIKE})(?!{_SETTING_NAME})"
    rf"(?P<opaque_token>{_TOKEN_CHARACTER}+={{0,2}})"
)
_CANDIDATE = re.compile(
    f"{_SELF_DESCRIBING}|{_ASSIGNED_VALUE}|{_OPAQUE_TOKEN}", re.ASCII
)

# Matches every text containing a candidate. It has no lookarounds, so Arrow can run it as a finite automaton.
CANDIDATE_PREFILTER_PATTERN = (
    rf"{_SELF_DESCRIBING}|{_SECRET_NAME}\S{{6}}"
    rf"|{_NOT_WORDLIKE}{_TOKEN_CHARACTER}{{9}}|{_TOKEN_CHARACTER}{{9}}{_NOT_WORDLIKE}"
)


class Finding(NamedTuple):
    """A candidate ``value`` with its file path and surrounding context."""

    path: str
    before: str
    value: str
    after: str


class Candidate(NamedTuple):
    """A finding with its span (zero-based code point offsets, end exclusive) and the pattern that matched it."""

    start: int
    end: int
    kind: str
    finding: Finding


def find_candidates(text: str, path: str) -> Iterator[Candidate]:
    """Yield all non-overlapping candidates in ``text`` from left to right. Setting names are not candidates."""
    for match in _CANDIDATE.finditer(text):
        start, end = match.span(match.lastgroup)
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        yield Candidate(
            start, end, match.lastgroup, Finding(path, before, text[start:end], after)
        )
