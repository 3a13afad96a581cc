"""Data quality checks for records that the profile silently drops or miscounts."""
