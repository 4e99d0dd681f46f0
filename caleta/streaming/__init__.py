"""Structured Streaming versions of the maintained tables."""

from caleta.streaming.history_streams import (
    event_history_from_state,
    report_counts_from_state,
    start_event_dedup_stream,
    start_report_counts_stream,
)
from caleta.streaming.readings_stream import clean_from_state, start_readings_stream

__all__ = [
    "clean_from_state",
    "event_history_from_state",
    "report_counts_from_state",
    "start_event_dedup_stream",
    "start_readings_stream",
    "start_report_counts_stream",
]
