"""Pipelines that compose the operators: shared intermediate results and the jobs that publish them."""
