"""Batch jobs that validate input, quarantine invalid rows and publish only complete outputs."""
