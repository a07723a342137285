"""Predefined jobs and reports over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains these Parquet tables:

- ``loan_applications``: the raw history, one row per submission.
- ``loan_feed``: new submissions with submission and receipt timestamps. May contain duplicates from redelivery.
- ``loan_csv_lines``: an archive of delivered CSV files, one row per line.
- ``loan_book``: curated loans, for robustness tests.
- ``holdout_scores`` and ``fold_scores``: logged scores from model evaluation and from a tuning run.
- ``allowed_values`` and ``spelling_rules``: manually maintained lookup tables for correcting categorical values.

Queries write to a temporary warehouse. To persist the output, call the job in ``riskframe.plans`` or
``riskframe.streaming`` with your own warehouse.
"""
