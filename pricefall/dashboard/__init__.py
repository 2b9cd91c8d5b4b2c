"""Datasets for the yearly pricing dashboard: chart feeds, tiles, findings, cards and the JSON document."""
