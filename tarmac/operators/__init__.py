"""DataFrame-to-DataFrame operators: cleaning, analyses, windows, rankings, reports, joins."""
