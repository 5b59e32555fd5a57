"""Column logic: strict JSON typing, record rules, Avro datums and Avro schema documents."""
