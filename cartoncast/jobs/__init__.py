"""Scheduled jobs. Each reads from ``Inputs``, writes its tables to a ``Warehouse``, and is safe to rerun."""
