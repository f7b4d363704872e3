"""Readers for the raw inputs: pushed crawl messages, snapshot files and the warehouse tables."""
