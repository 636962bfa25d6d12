"""ledgerline: Spark-native warehouse jobs for quarterly financial-statement filings.

The package turns the four tab-separated members of a quarterly filings archive
(``sub``, ``num``, ``pre``, ``tag``) plus a ticker file into raw tables, nested
per-company documents and balance-sheet / income-statement / cash-flow fact
tables, and ships the table operators and data-quality checks used around them.

Everything is expressed with the DataFrame API so Catalyst can prune, push down
and re-plan; Python runs on executors only to open ZIP archives.
"""

__version__ = "0.1.0"
