SELECT rID,
       CAST(count_if(salesRank = 1) AS INTEGER) AS yearsFirst,
       CAST(count_if(salesRank <= 5) AS INTEGER) AS yearsInTop,
       count_if(salesRank <= 5) = (SELECT count(DISTINCT year) FROM rep_ranks) AS inTopEveryYear
FROM rep_ranks GROUP BY rID
