"""DataFrame operators: rules, metrics, profiles, tags, reports and sinks."""
