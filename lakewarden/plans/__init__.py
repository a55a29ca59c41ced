"""Batch jobs that combine sources and operators, write to a lake and report their results."""
