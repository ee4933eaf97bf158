"""Retail sales warehouse on Spark.

Cleans raw order lines, loads a star schema of five dimensions and three facts
with insert-if-absent semantics, and answers the dashboard analyses over it.
"""
