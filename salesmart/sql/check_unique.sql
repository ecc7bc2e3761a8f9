SELECT rID, CAST(count(*) AS BIGINT) AS occurrences
FROM roster_reps GROUP BY rID HAVING count(*) > 1 OR rID IS NULL
