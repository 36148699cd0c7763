"""DataFrame -> DataFrame operators: model tables, summaries, reports, checks."""
