"""The incremental landing-file flow on Structured Streaming."""
