"""Sources and sinks: typed table reads, the inventory file, typed appends and
publishing masked tables to new locations."""
