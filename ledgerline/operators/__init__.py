"""Generic table operators: ``DataFrame -> DataFrame`` functions parameterised by column names.

They know nothing about filings; the jobs in ``ledgerline.plans`` apply them to
the filing tables.
"""
