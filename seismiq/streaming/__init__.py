"""Structured Streaming jobs: the producer and consumer as continuous queries,
and checkpointed aggregates over the topic."""
