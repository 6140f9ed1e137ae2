"""Typed readers and writers of the workload's tables."""
