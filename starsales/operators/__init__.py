"""Building blocks of the star: dense keys, dimensions, fact, checks, top-k."""
