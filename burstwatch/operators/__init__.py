"""DataFrame-to-DataFrame operators: windows, counts, profiles, sketches, baselines."""
