"""Jobs over the filing tables.

Every public job takes ``(spark, tables_dir)``, reads the stored tables it
needs and returns a lazy DataFrame (jobs that must persist results write them
below ``spark.checkpoint.dir`` first and return the stored rows). Where the
result can be stated in plain SQL, the module carries that SQL as a constant
named for what it computes; the test-suite checks each job against it with
DuckDB.
"""
