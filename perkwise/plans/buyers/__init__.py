"""Buyer and revenue analytics jobs."""
