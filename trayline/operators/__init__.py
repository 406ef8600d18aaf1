"""DataFrame -> DataFrame operators of the meal service."""
