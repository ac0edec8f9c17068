"""Live word-count jobs on Structured Streaming, with checkpointed, replay-safe sinks."""
