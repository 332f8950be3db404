WITH
@robots
SELECT origin, is_allow, pattern, count(fetch_id) AS decided_count
FROM rules LEFT JOIN verdicts USING (origin, is_allow, pattern)
GROUP BY ALL
