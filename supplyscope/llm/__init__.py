"""Jobs that prepare text, web pages and vectors for training language models.

Nothing else in the library imports this subpackage.  Every module holds one
operator with a general interface, and a job function of ``(spark,
tables_dir)`` that applies it to a whole table.
"""
