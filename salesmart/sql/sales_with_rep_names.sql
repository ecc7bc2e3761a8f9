SELECT s.*, r.firstName, r.surName
FROM sales_table s JOIN staged_reps r ON s.repID = r.rID
ORDER BY s.sID LIMIT 10
