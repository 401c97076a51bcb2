"""Publish, decode, validate and backfill the rate feed's JSON responses."""
