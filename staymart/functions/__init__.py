"""Column expressions that use only built-in Spark functions.

Widely used expressions are written as SQL strings, which take one JVM call to build, whereas each
`Column` operator takes about twenty.
"""
