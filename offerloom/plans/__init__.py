"""Predefined queries over a directory of raw inputs.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed in SQL
have a ``.sql`` file of the same name in the same directory, and the tests compare the two results.
"""
