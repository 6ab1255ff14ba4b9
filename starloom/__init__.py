"""starloom: star-schema loading as Spark DataFrame operators.

The library turns historical and daily extracts of a content platform into a
star schema: Type 1, Type 2 and hybrid slowly changing dimensions, a calendar
dimension, and event, snapshot and first-seen fact tables. Every operator is a
function from DataFrames to DataFrames, so Catalyst plans the whole load.
"""

__version__ = "0.1.0"
