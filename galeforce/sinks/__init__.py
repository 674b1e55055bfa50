"""Writers: flat table appends, partitioned JSON archives, dual and dead-letter sinks, snapshots."""
