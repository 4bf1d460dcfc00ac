"""DataFrame operators over indicators, observations, runs and sinks."""
