"""Readers and writers: source tables, portal pages, landed JSON and the serving table."""
