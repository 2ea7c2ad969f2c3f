"""Column expressions used by the transforms; none of them shuffles."""

from gaugeflow.functions.payload import (
    encode_body,
    encode_key,
    is_blank_line,
    parse_payload,
    parse_readings_array,
)
from gaugeflow.functions.times import event_time, ingest_clock, iso_utc, utc_date, utc_month

__all__ = [
    "encode_body",
    "encode_key",
    "event_time",
    "is_blank_line",
    "ingest_clock",
    "iso_utc",
    "parse_payload",
    "parse_readings_array",
    "utc_date",
    "utc_month",
]
