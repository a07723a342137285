"""Column expressions: row-level building blocks that never start a job."""
