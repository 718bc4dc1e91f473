"""DataFrame-to-DataFrame operators: devices, cutoff, cleaning, series, validation."""
