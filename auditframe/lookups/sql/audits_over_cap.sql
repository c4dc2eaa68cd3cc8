SELECT * FROM {{lookups/cases_per_audit}} WHERE cases > 4
