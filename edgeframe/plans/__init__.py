"""Pipelines that combine sources, operators and sinks: text file jobs, persisted tables and table maintenance."""
