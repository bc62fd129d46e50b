"""Data ingestion: CSV exports, deliveries of raw lines, feed tables and their ingestion records."""
