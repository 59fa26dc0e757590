"""Jobs that parse landed payloads into typed tables."""
