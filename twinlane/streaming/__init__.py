"""Speed layer: Structured Streaming jobs that resume from a checkpoint."""
