"""Drug-safety reports, signal detection and adverse event models."""
