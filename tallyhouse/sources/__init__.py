"""Readers: source tables, warehouse tables, delimited staging text, seed CSV and JDBC."""
