"""Ticketing analytics on Spark.

Operators over the tables of a bus and train ticketing system: trip search,
timetable generation, seat holds, bookings, waitlists, ticket resale and swaps,
promotions, notifications, operational reports and request-log analysis.
Every operator is a function over DataFrames, so it runs the same on a laptop
and on a cluster; the ``plans`` package wires operators to stored tables.
"""

__version__ = "0.1.0"
