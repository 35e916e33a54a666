SELECT batting_team, count(*) AS innings, sum(total)::BIGINT AS runs,
       max(total)::BIGINT AS highest_total
FROM (SELECT batting_team, sum(total_runs) AS total
      FROM bronze_deliveries GROUP BY match_id, inning, batting_team)
GROUP BY ALL
