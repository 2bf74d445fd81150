"""Column expressions: parsing, wall-clock time, ride measures and planar geometry.

Long formulas are written as Spark SQL over column names. Every operator on a ``Column`` costs several Py4J round
trips, which for the geometry expressions would add seconds to each job's startup.
"""
