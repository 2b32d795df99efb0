"""Constraint audits and cross-table reconciliation for the university data."""
