"""Sources and sinks: line readers, the table-folder layout, writers and numbered writes."""

from punctuality.sources.lines import (
    drop_airport_header,
    drop_flight_header,
    drop_header,
    read_ordered_text_lines,
    read_text_lines,
    scan_airport_lines,
    scan_flight_lines,
)
from punctuality.sources.numbered import NumberedWrites
from punctuality.sources.sinks import fresh_folder, work_area, write_table, write_text_lines

__all__ = [
    "NumberedWrites",
    "drop_airport_header",
    "drop_flight_header",
    "drop_header",
    "fresh_folder",
    "read_ordered_text_lines",
    "read_text_lines",
    "scan_airport_lines",
    "scan_flight_lines",
    "work_area",
    "write_table",
    "write_text_lines",
]
