"""Building blocks: cleaning, staging and core shapes, joins, windows, aggregates, checks."""
