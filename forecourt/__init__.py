"""Inventory, sales and price analytics built on crawled snapshots of a used-car site."""

__version__ = "0.1.0"
