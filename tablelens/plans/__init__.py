"""Analyses composed from the operators, and jobs that run them on a folder of tables."""
