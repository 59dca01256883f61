"""Column functions: JSON field access, event-time parsing, exact rounding."""

from sensorflow.functions.eventtime import (epoch_day, event_second,
                                             format_event_time,
                                             parse_event_time)
from sensorflow.functions.jsonfields import (is_json_number, is_json_object,
                                              json_kind, json_text,
                                              parse_json_object)
from sensorflow.functions.rounding import round_half_even_exact

__all__ = [
    "epoch_day", "event_second", "format_event_time", "parse_event_time",
    "is_json_number", "is_json_object", "json_kind", "json_text",
    "parse_json_object", "round_half_even_exact",
]
