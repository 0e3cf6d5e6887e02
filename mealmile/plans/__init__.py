"""Batch jobs that load orders from the raw export into the warehouse and keep it up to date."""
