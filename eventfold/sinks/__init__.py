"""Writers: exactly-once files, changelog rows, keyed snapshots."""
