"""Fault injection helpers for failing a job at a chosen step."""

from itertools import count

import pytest


class Interrupted(Exception):
    """Simulates an application crash."""


def fail_on_calls(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    *call_numbers: int,
    after: bool = False
) -> None:
    """Patch ``target.name`` to raise on the given calls (1-based). If ``after`` is set, run the original call first."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) not in call_numbers:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Interrupted

    monkeypatch.setattr(target, name, wrapper)
