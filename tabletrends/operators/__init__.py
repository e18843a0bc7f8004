"""DataFrame operators: reshape, series, records, text, aggregates, set
operations, regression, sketches and keyed upserts."""
