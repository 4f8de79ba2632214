"""DataFrame -> DataFrame operators, each keyed by meter_id."""
