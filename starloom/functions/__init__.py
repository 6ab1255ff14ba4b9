"""Column-level helpers: surrogate keys, date keys, text forms and comparisons."""

from starloom.functions.keys import (
    CALENDAR_END,
    CALENDAR_START,
    OPEN_END,
    UNKNOWN_KEY,
    WORLD_START,
    as_key_text,
    date_key,
    differs,
    surrogate_key,
)

__all__ = [
    "CALENDAR_END",
    "CALENDAR_START",
    "OPEN_END",
    "UNKNOWN_KEY",
    "WORLD_START",
    "as_key_text",
    "date_key",
    "differs",
    "surrogate_key",
]
