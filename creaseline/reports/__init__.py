"""Leaderboards, records and scorecards computed from the raw tables."""
