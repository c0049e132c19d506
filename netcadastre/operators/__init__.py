"""Relational building blocks shared by the inventory jobs."""
