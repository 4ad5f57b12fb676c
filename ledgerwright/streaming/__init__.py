"""Structured Streaming jobs over the line and header change feeds.

Feeds contain duplicates, and some changes arrive days late. Every job here produces the same result
regardless of arrival order, micro-batch boundaries and restarts.
"""
