"""Claim and policy reports, fraud leads, estimates and models. None outputs unmasked names."""
