"""Relational building blocks and analytics over DataFrames."""
