"""The inventory jobs, composed from the operators.

Each module offers DataFrame-level functions (inputs in, result out) and, for
every job, a function of ``(spark, base)`` that reads the tables stored under
``base`` and returns the job's result DataFrame without acting on it.
"""
