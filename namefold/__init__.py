"""namefold: standardize large tables of hand-typed institution names on Spark.

The library turns raw survey extracts and an official register into cleaned,
counted and normalized names, reduces names to word profiles, weighs words per
area, finds unknown words against lexicons, pairs and clusters variant
spellings, picks a representative per cluster and links it to the register.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes them down.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
