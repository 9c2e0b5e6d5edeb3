"""DataFrame -> DataFrame steps: versions, features, filters, joins, windows, reports."""
