"""Jobs kept current over arriving files with Structured Streaming, restartable from their checkpoints."""
