"""Jobs: catalog statements, loads, feed ingest, and the flight, tip, Avro and file jobs over input tables."""
