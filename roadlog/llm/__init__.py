"""Preparing text for training: filters, de-duplication, splitting and packing.

Each module holds one operator with its own general interface and the job that
applies it to the text tables.
"""
