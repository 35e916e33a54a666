SELECT *, round((won / "count" * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS win_pct
FROM (SELECT venue, toss_decision, count(*) AS "count",
             count(*) FILTER (winner = toss_winner) AS won
      FROM silver_matches GROUP BY ALL)
