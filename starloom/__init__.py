"""Starloom: a PySpark sales warehouse that loads raw CRM and ERP extracts into a validated star schema."""

__version__ = "0.1.0"
