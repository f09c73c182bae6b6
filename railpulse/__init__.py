"""Spark-native analytics for rail-network ridership and punctuality.

The package turns raw tap counts, slot profiles, a versioned station registry,
a line directory and punctuality reports into cleaned tables, an enriched tap
table, crowding / punctuality / trend / saturation marts and the reports built
on them.  Every operator is a function from DataFrames to a DataFrame (or from
Columns to a Column) so the whole pipeline stays one Catalyst plan per job.
"""

__version__ = "0.1.0"
