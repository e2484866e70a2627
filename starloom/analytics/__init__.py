"""Warehouse reports: sales trends, customer behaviour and product performance.

Order lines are always aggregated before applying window functions. Window partition size is therefore bounded by the
number of dates or categories, never by the number of lines, customers or products.
"""
