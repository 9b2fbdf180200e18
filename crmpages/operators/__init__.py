"""DataFrame operators: filters, joins, ordering, reshaping and profiling."""
