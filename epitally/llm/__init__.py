"""Text corpus preprocessing for language model training.

The operators take and return DataFrames; ``queries`` applies each to the stored tables. They read
only the columns they specify, so other column names are unrestricted. Nothing else in the
library depends on this package.
"""
