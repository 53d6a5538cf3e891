"""roadlog: Spark jobs for paged public collision records.

The library lands the three linked collision datasets (crashes, vehicles and
persons), audits and removes duplicate deliveries, cleans dates, times,
coordinates and multi-valued fields, joins the tables into one wide table and
produces the reports a data team runs on them.  Everything is expressed as
DataFrame transformations so Catalyst plans the work and Spark scales it.
"""

__all__ = ["schemas"]
