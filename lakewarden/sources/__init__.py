"""Sources and sinks for databases, snapshots, object storage, JSON feeds and lake tables."""
