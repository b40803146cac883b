"""Sources and sinks: manifests, payload stores, SequenceFiles, runs and stored tables."""
