"""Data quality audits and tests. Checks return their results as rows; the `require_` functions raise on failure."""
