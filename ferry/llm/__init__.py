"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its own interface, and a job of
``(spark, folder)`` that applies it to the landed table it is meant for.
Nothing outside this package imports it.

Importing it sends its functions to Python workers by value, so workers need the libraries it uses but not this package.
"""

from ferry.operators.rows import ship_library

ship_library()
