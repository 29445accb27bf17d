"""Ready-to-run jobs and reports over a folder of tables, one function per report or job.

Report functions take ``(spark, tables_dir)`` plus keyword parameters and return a DataFrame; jobs that
write (text, documents, keyed store, topics, streams) write under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
