"""Sources and sinks: stored tables, current pages, snapshots and CSV export."""
