"""Whole jobs: read a folder of ledger tables and run one query on it.

Each job takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults are the standard report settings, and returns a lazy DataFrame.
Jobs that publish tables write them under :func:`ledgerlake.session.output_root`.
"""
