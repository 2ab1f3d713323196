r"""Chat template that renders each turn as ``<turn>role``, a newline, the text, ``</turn>`` and a newline.

Escaping prevents text from injecting a turn or a special token. A backslash is inserted after the ``<`` of
``<turn``, ``</turn`` and ``<|``, before every backslash, and before any newline in a role. Unescaping removes
the inserted backslashes.
"""

import re

TURN_START = "<turn>"
TURN_END = "</turn>\n"

_NEEDS_ESCAPE = re.compile(r"\\|<(?=/?turn|\|)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(rf"{TURN_START}((?:\\.|[^\\\n])*+)\n(.*?){TURN_END}", re.DOTALL)


def escape(text: str) -> str:
    """Escape turn delimiters, special token prefixes and backslashes."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`. Also works on a concatenation of escaped texts."""
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a (header, body, footer) tuple."""
    return (
        TURN_START + escape(role).replace("\n", "\\\n") + "\n",
        escape(text),
        TURN_END,
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one (role, text) pair per turn."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]
