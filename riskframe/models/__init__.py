"""Binary classifiers and their cross-validated tuning."""
