"""Models that predict missing codes and prices from an article's title and category."""
