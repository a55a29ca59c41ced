"""Tests for the library. All names, numbers and text in the test data are synthetic."""
