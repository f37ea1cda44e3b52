"""Fitted models. Data stays distributed; the driver collects only sums, parameters and a fixed-size sample."""
