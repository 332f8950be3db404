WITH
@fetched
SELECT * FROM fetched
