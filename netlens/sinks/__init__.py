"""Writers for job outputs (append, hour-replacing and partitioned sinks)."""
