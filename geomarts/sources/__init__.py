"""Readers for the event log and the city table."""

from geomarts.sources.cities import read_cities
from geomarts.sources.events import read_events, read_event_stream, check_schema

__all__ = ["read_cities", "read_events", "read_event_stream", "check_schema"]
