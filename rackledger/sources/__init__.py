"""Landing zone readers and payload parsers. All schemas are explicit, never inferred."""
