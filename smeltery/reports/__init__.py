"""Business and operational reports, implemented as DataFrame transformations."""
