"""Earthquake pipeline: from a daily CSV feed through a raw data lake and an operational table to daily marts."""
