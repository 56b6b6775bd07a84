"""Long-running Structured Streaming jobs over the message logs."""
