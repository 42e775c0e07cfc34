"""Relational operators over decoded record logs: aggregates, running values, audits, snapshots."""
