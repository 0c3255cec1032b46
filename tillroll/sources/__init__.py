"""Readers for the raw tables and for other inputs (JDBC, shared lineitem)."""
