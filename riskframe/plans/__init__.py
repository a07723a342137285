"""Loan pipelines that compose operators with lender-specific columns, rules and settings."""
