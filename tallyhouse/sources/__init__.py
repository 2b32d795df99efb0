"""Readers and writers for input tables, CSV, dumps, JSON, committed tables and scratch storage."""
