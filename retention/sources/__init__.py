"""Readers of the customer exports and feeds, and lake-table writers."""
