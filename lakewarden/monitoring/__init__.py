"""Health monitoring for data lake jobs, based on run history, logs and the audit log."""
