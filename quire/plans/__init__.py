"""Jobs over a folder of tables: each reads its inputs, runs operators and
returns (and, for updates, writes) the result. Every job takes
``(spark, folder)`` plus optional parameters."""
