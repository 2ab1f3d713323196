"""License detection rules with their priorities, prefilter keywords and regex patterns."""

import re
from dataclasses import dataclass

from examlake.llm.licenses import signatures

# Rule kinds with higher confidence take priority.
CONFIDENCE = {
    "tag": 1.0,
    "text": 0.95,
    "notice": 0.9,
    "link": 0.85,
    "version": 0.8,
    "name": 0.6,
    "mention": 0.4,
}
KEYWORDS_PER_RULE = 3

_GROUP = re.compile(r"\(\?:([^()]*)\)(?:\{[\d,]+\})?\??")


@dataclass(frozen=True)
class Rule:
    """A license signature. See :mod:`signatures` for the pattern syntax. Groups must not capture or nest."""

    label: str
    kind: str
    pattern: str

    @property
    def keywords(self) -> list[str]:
        """The longest words that every match must contain. Texts missing any of them skip the regex search."""

        def mask_group(match: re.Match) -> str:
            alternatives = match[1].split("|")
            return (
                " "
                if all(alt[:1] == " " for alt in alternatives)
                or all(alt[-1:] == " " for alt in alternatives)
                else "?"
            )

        masked_pattern = _GROUP.sub(mask_group, self._spelled_both_ways)
        words = [word for word in masked_pattern.split() if word.isalnum()]
        if not words or re.search("[|()]", masked_pattern):
            raise ValueError(
                f"The rule {self.pattern!r} needs a word that is outside all alternatives."
            )
        return sorted(dict.fromkeys(words), key=len, reverse=True)[:KEYWORDS_PER_RULE]

    @property
    def regex(self) -> str:
        """The regex for texts in which each word is prefixed with its index, as in ``<0>mit<1>license<``."""
        body = self._spelled_both_ways.replace(r"\w", "[^<]").replace(" ", r"<\d++>")
        return rf"<\d++>{body}(?=<)"

    @property
    def _spelled_both_ways(self) -> str:
        return (
            self.pattern
            if self.kind == "mention"
            else re.sub(r"\blicense", "licen[cs]e", self.pattern)
        )


def parse_rules(kind: str, table: str) -> list[Rule]:
    """Parse one rule from each line that contains a label followed by a pattern."""
    return [
        Rule(label, kind, pattern)
        for label, pattern in re.findall(r"^(\S+) +(.+)$", table, re.MULTILINE)
    ]


RULES = (
    *parse_rules("tag", signatures.TAGS),
    *parse_rules("text", signatures.TEXTS),
    *parse_rules("notice", signatures.NOTICES),
    *parse_rules("link", signatures.LINKS),
    *parse_rules("version", signatures.VERSIONED_NAMES),
    *parse_rules("name", signatures.NAMES),
    *parse_rules("mention", signatures.MENTIONS),
)
