"""Whole jobs: validate parameters and inputs, run operators, write outputs."""
