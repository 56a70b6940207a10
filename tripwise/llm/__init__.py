"""Training-data operators over text corpora: filtering, scanning, scoring, mixing, sharding.

Each module holds one operator with a general interface over DataFrames; :mod:`jobs` applies
them to the stored tables with production parameters.
"""
