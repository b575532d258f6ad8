"""Operators for preparing large text corpora: scoring, cleaning, de-duplicating, sharding and encoding documents."""
