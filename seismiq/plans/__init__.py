"""Whole jobs: each reads the tables it needs from a tables folder and returns a DataFrame.

Every job function takes ``(spark, tables_dir)`` plus keyword parameters
with the defaults the dashboard and the producer use.
"""
