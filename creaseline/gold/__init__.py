"""The eleven reporting tables derived from the silver layer."""
