"""Ingestion of landed CSV files into bronze tables."""
