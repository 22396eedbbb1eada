"""Individual steps of the report pipeline, for tracing how a slip or total was computed."""
