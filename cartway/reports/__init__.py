"""DataFrame transformations for sales reports, dashboards and input data profiling."""
