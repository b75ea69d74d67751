"""Batch jobs that build, maintain and export from the warehouse.

Each job is a function over `Table`s and DataFrames, paired with an entry point that reads an input
folder and runs against `warehouse_dir`, seeding a new warehouse first. If `warehouse_dir` is
omitted, the job uses a scratch warehouse, which makes it safe as a dry run.
"""
