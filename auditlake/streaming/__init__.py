"""Structured Streaming jobs over the findings change feed."""

from auditlake.streaming.finding_state import (
    run_findings_state_stream, read_finding_state, run_open_findings_per_audit_stream,
    read_open_findings_per_audit,
)
from auditlake.streaming.alerts import run_critical_finding_alerts
from auditlake.streaming.daily_counts import run_daily_change_counts_stream, read_daily_change_counts
from auditlake.streaming.feed_landing import (
    feed_landing_status, read_feed_rejects, read_landed_feed, run_change_feed_landing,
)

__all__ = [
    "feed_landing_status", "read_feed_rejects", "read_landed_feed", "run_change_feed_landing",
    "run_critical_finding_alerts",
    "run_findings_state_stream", "read_finding_state", "run_open_findings_per_audit_stream",
    "read_open_findings_per_audit", "run_daily_change_counts_stream", "read_daily_change_counts",
]
