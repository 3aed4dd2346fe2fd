"""Batch jobs and reports.  Functions named after a report take
``(spark, tables_dir)`` and read the Parquet tables stored in that folder;
the DataFrame -> DataFrame functions beside them do the actual work."""
