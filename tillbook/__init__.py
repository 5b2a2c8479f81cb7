"""Settle cash-register closures on Spark: sales, VAT, payments, deposits and dispatch guides."""
