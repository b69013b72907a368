"""Job entry points, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a read-only folder of tables (see ``scan_table``). Jobs that write use a new scratch
warehouse in the shared folder, seeded with a copy of the stored tables, so they exercise the real
load end to end without modifying the source data.
"""
