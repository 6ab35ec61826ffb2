"""Prepare, classify and label outpatient medical claims on Spark."""
