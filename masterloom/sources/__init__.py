"""Source readers. Each returns data in a declared schema or raises a descriptive input error."""
