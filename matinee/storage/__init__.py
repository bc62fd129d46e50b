"""Table storage: sinks, snapshots and the shared scratch area."""
