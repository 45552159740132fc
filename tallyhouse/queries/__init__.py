"""Ready-made queries over a data folder. Each is a function of a session and that folder.

The folder holds the input tables described in `tallyhouse.sources.tables`. Queries that store something do
so at a new location under the checkpoint folder. Beside the queries lie .sql files that state their results
in plain DuckDB SQL; the tests compare the two.
"""
