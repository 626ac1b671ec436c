"""Batch jobs, one package for each subject area."""
