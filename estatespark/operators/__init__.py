"""Table operators: filters, masks, fills, encodings, joins, aggregations and profiles."""
