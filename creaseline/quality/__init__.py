"""Data quality checks and repairs that keep invalid raw records from distorting reports."""
