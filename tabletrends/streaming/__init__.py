"""Structured Streaming jobs: word counts and person-line parsing as files land."""

from tabletrends.streaming.landings import landing_delays, late_lines, start_landing_delay_stream
from tabletrends.streaming.person_lines import (
    parsed_records,
    quarantined_lines,
    start_person_parse_stream,
)
from tabletrends.streaming.word_counts import (
    read_landed_lines,
    start_windowed_word_count_stream,
    start_word_count_stream,
    windowed_word_count_table,
    word_count_table,
)

__all__ = [
    "landing_delays",
    "late_lines",
    "start_landing_delay_stream",
    "parsed_records",
    "quarantined_lines",
    "start_person_parse_stream",
    "read_landed_lines",
    "start_windowed_word_count_stream",
    "start_word_count_stream",
    "windowed_word_count_table",
    "word_count_table",
]
