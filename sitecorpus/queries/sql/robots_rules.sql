WITH
@robots
SELECT origin, is_allow, pattern FROM rules
