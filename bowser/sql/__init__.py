"""SQL files that define derived tables by name (see ``plans.loads.sql_transform``)."""
