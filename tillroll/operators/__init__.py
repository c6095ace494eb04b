"""DataFrame-to-DataFrame operators: enrichment, reports, baskets, pairs, mining,
similarity and layout."""
