"""DataFrame operators: row-level changes, merges, constraints, quality rules,
change data capture, versioned snapshots and table maintenance."""
