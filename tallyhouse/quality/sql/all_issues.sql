-- The issues of all six checks.
SELECT * FROM {{schema_issues}}
UNION ALL SELECT * FROM {{duplicate_issues}}
UNION ALL SELECT * FROM {{freshness_issues}}
UNION ALL SELECT * FROM {{null_spike_issues}}
UNION ALL SELECT * FROM {{rule_issues}}
UNION ALL SELECT * FROM {{order_date_issues}}
