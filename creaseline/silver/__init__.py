"""Typed, null-filled and deduplicated views of the raw matches and deliveries."""
