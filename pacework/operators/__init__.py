"""DataFrame -> DataFrame operators over payloads and typed tables."""
