"""Orchestrate the jobs as a single pipeline run or as a long-running service."""
