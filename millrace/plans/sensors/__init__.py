"""Sensor pipeline that loads CSV readings into a keyed fact table, two daily marts and audit results."""
