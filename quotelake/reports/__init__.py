"""Read-only reports on the market, instruments and job operations."""
