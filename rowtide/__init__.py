"""rowtide: change-data-capture pipelines on Spark.

Profile and purchase records are split into keyed staging tables, captured
as change events on one topic per table, decoded into typed rows, and kept
as serving tables holding the latest row per key.  Every transform is a
function from DataFrame to DataFrame, shared by batch and streaming jobs;
reading and writing happen at the edges (``rowtide.sources``).
"""

from rowtide.entities import ENTITIES, LOCATIONS, LOGINS, PURCHASES, USERS, EntitySpec, Field

__all__ = ["ENTITIES", "USERS", "LOGINS", "LOCATIONS", "PURCHASES", "EntitySpec", "Field"]
