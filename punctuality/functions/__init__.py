"""Column expressions: the flight and airport line grammar and the report format."""

from punctuality.functions.fields import (
    AIRPORT_HEADER,
    FLIGHT_HEADER,
    airport_fault,
    airport_id_of,
    airport_name_of,
    cancelled_of,
    carrier_of,
    delay_of,
    delayed_of,
    dest_of,
    field,
    flight_date_of,
    flight_fault,
    month_of,
    origin_of,
    split_fields,
    split_once,
    text_of,
    year_of,
)
from punctuality.functions.checks import require

__all__ = [
    "AIRPORT_HEADER",
    "FLIGHT_HEADER",
    "airport_fault",
    "airport_id_of",
    "airport_name_of",
    "cancelled_of",
    "carrier_of",
    "delay_of",
    "delayed_of",
    "dest_of",
    "field",
    "flight_date_of",
    "flight_fault",
    "month_of",
    "origin_of",
    "require",
    "split_fields",
    "split_once",
    "text_of",
    "year_of",
]
