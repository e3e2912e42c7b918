"""Scans and sinks: stored tables, the reading topic and partitioned outputs."""

from gridpulse.sources.tables import (
    Dataset, scan_devices, scan_messages, scan_readings, scan_samples, scan_trips, scan_zones, stream_glob,
)

__all__ = ["Dataset", "scan_devices", "scan_messages", "scan_readings", "scan_samples", "scan_trips",
           "scan_zones", "stream_glob"]
