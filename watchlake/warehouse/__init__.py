"""Table definitions, connections and the load job for the BI warehouse."""
