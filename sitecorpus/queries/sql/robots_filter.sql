WITH
@robots
SELECT fetch_id, coalesce(is_allow, true) AS allowed, pattern AS deciding_pattern FROM verdicts
