"""Batch jobs. Each reads raw inputs or an upstream job's tables and writes named tables to an output folder.

A module's ``run`` executes the job on caller-supplied folders. An additional ``(spark, data_dir)`` entry point
runs the job and its upstream dependencies from the raw inputs, and returns its main table.
"""
