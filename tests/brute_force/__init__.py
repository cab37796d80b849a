"""Row-by-row Python reference implementations of queries that are hard to express in SQL.

They share no logic with the library. Each takes all input tables as lists of dicts and returns the expected rows.
"""

from tests.brute_force import catalog, graphs, records

EXPECTED = {**records.EXPECTED, **catalog.EXPECTED, **graphs.EXPECTED}
