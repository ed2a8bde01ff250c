"""Streaming jobs over the access-control and cashless feeds."""

from matchday.streaming.feeds import (
    cashless_audit_stream,
    fixture_attendance_stream,
    late_ticket_link_stream,
    missing_identifier_audit_stream,
    scan_resolution_stream,
)

__all__ = ["cashless_audit_stream", "fixture_attendance_stream", "late_ticket_link_stream", "missing_identifier_audit_stream", "scan_resolution_stream"]
