"""Jobs that publish and audit the silver and gold layers."""
