"""Predefined pipelines over a directory of input tables. Each takes `(spark, data_dir)`.

Plans never modify their input. A plan that writes uses a scratch store initialized from the input
tables, so it also serves as a dry run of the job that it calls.
"""
