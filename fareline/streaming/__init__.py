"""Message decoding, lateness rules and Structured Streaming jobs."""
