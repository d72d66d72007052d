"""Column expressions shared by the operators: wire encodings and staging checks."""

from rowtide.functions.wire import (
    iso_time,
    millis_to_time,
    money_from_text,
    money_from_wire,
    money_to_wire,
    round_to_second,
    time_to_millis,
)

__all__ = [
    "iso_time",
    "millis_to_time",
    "money_from_text",
    "money_from_wire",
    "money_to_wire",
    "round_to_second",
    "time_to_millis",
]
