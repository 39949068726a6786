"""Jobs kept current from streams of file drops with Structured Streaming."""
