"""Pipelines for nested shop documents: validation, loading, bulk updates, retention and reports."""
