"""Small reporting queries, each built on one of the expressions used by the gold tables."""
