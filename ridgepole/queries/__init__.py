"""Predefined reports and sandboxed job runs over a folder of tables, each a function of `(spark, data_dir)`.

The input folder is never modified. A query that runs a job uses a sandbox warehouse and returns what the job wrote.
Each module has a companion `<module>_sql` with equivalent plain SQL, which the tests run on DuckDB.
"""
