"""Retail analytics: sales, items, prices, baskets and inventory movements.

Rows are always aggregated before window functions are applied, so window partition sizes are bounded by the
number of dates, items or stores and never grow with the number of tickets.
"""
