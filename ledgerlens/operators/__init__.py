"""Analyses implemented as DataFrame transformations.

Each subpackage also has `queries`, which runs its operators on a directory of tables. Most have
`duckdb_sql`, an independent reference implementation that the tests compare results against.
"""
