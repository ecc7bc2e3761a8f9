SELECT * FROM staged_reps
