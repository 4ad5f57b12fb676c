"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators select only the columns they need, so extra input columns never cause name collisions.
Reused DataFrames are materialized in the session's shared directory and survive executor loss.
"""
