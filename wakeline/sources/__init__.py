"""Sources and sinks: the log, the change table, audit snapshots and derived tables."""
