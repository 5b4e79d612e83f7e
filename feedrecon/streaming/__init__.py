"""Long-running Structured Streaming services; each can be stopped and restarted at any time."""
