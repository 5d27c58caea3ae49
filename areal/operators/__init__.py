"""DataFrame-to-DataFrame steps: spatial, crosswalks, indicators, panel, profile, checks."""
