"""Data quality audits for every layer. Audits return all findings as rows; quality gates raise on them."""
