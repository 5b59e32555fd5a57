"""Row-level operators: filters, projections, grouping, per-group functions, ordering and top-k."""
