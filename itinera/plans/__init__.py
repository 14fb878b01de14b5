"""Batch jobs that ingest deliveries, prepare the province tables and keep them up to date."""
