"""Read inputs, publish outputs and persist intermediate results to shared storage."""
