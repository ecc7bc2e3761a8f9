SELECT file_name,
       CASE WHEN file_name = (SELECT min(file_name) FROM roster_reps) THEN 'reps'
            WHEN regexp_matches(file_name, 'pharmaSalesTxn.*\.xml$')
                 AND file_name IN (SELECT file_name FROM txn_rows) THEN 'txns'
            ELSE 'ignored' END AS role
FROM (SELECT file_name FROM roster_rows UNION SELECT file_name FROM txn_rows)
