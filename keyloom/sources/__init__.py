"""Sources and sinks: topic envelopes, landing folders, topic folders and document tables."""
