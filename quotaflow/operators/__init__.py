"""DataFrame-to-DataFrame operators: enrichment, commissions, reports, quality."""
