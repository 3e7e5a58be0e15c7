"""Compositions of the operators: staging, loading and reports."""
