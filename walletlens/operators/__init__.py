"""DataFrame transformations used in the analysis. They do not read input paths or publish outputs."""
