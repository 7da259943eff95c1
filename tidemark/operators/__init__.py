"""DataFrame-to-DataFrame operators: cleaning, summaries, reports, analyses."""
