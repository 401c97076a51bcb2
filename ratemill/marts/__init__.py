"""The two data marts for downstream queries: hourly rates, and deals with their profits."""
