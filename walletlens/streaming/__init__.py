"""Streaming and incremental merge jobs that keep tables up to date as transactions arrive."""
