"""Datasets and reports defined as lazy DataFrame transformations, with no file I/O."""
