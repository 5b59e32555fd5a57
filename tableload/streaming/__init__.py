"""Structured Streaming jobs: feed files and Avro bus messages, exactly once across restarts."""
