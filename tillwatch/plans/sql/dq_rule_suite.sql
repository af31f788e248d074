SELECT *,
    5 - (is_complete::INT + is_accurate::INT + is_consistent::INT + is_timely::INT + is_valid::INT) AS failed_rules
FROM quality_verdicts
