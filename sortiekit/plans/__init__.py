"""End-to-end jobs and the named queries over a folder of tables.

A *job* takes DataFrames and output paths and does the work of one task of a
data team (extract and write points, train and save a model, score new
records).  A *query* takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns the DataFrame the job produced.
"""
