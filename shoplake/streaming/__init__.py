"""The warehouse's operators run as checkpointed Structured Streaming queries."""
