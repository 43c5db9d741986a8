"""Models trained on clean events. Those that take a `cutoff` never train on data after it."""
