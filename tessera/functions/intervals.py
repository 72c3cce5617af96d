"""Bucket intervals such as ``500ms``, ``1s``, ``7m``, ``1h`` or ``3d``."""

from __future__ import annotations

import re

_INTERVAL = re.compile(r"(\d+)(ms|s|m|h|d)")

# Microseconds per unit of an interval: milliseconds, seconds, minutes, hours, days.
UNIT_MICROS = {"ms": 1_000, "s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}

# Longest accepted interval (about 31,700 years), far inside the range of a long.
MAX_INTERVAL_MICROS = 10**18 - 1


def parse_interval(text: str) -> int:
    """Return the length of ``text`` in microseconds.

    The text is stripped and must be digits followed by ``ms``, ``s``, ``m``
    (minutes), ``h`` or ``d``.  Zero and unrepresentable lengths are rejected.
    """
    if not isinstance(text, str):
        raise ValueError(f"interval must be text such as '1m', got {text!r}")
    stripped = text.strip()
    match = _INTERVAL.fullmatch(stripped)
    if match is None:
        raise ValueError(f"bad interval {text!r}; write a whole number and a unit (ms, s, m, h or d), such as 90s")
    micros = int(match.group(1)) * UNIT_MICROS[match.group(2)]
    if micros == 0:
        raise ValueError(f"interval {text!r} is zero")
    if micros > MAX_INTERVAL_MICROS:
        raise ValueError(f"interval {text!r} is too long")
    return micros


def interval_name(text: str) -> str:
    """The canonical spelling of an interval, used to name output folders."""
    parse_interval(text)
    return text.strip()
