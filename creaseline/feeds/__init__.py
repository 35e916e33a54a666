"""Incremental table updates from the scorers' change feeds of new and corrected records."""
