"""Readers and writers: input tables, rule files, snapshots, indexes and keyed tables."""
