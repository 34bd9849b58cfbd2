"""DataFrame -> DataFrame operators, grouped by telemetry family."""
