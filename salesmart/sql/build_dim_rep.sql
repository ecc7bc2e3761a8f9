SELECT rID, firstName, surName FROM staged_reps
