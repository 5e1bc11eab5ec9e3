"""staytables: Spark jobs that turn captured short-term-rental search pages
into typed, analysis-ready listing tables.

The package works on pages that were already captured (it never fetches).
Every operator is a DataFrame-to-DataFrame function; the only Python stage is
the HTML extraction in :mod:`staytables.operators.extract`.
"""

__version__ = "0.1.0"
