SELECT table_name, row_count, if(table_name = 'matches', 22, 20) AS column_count
FROM published_counts WHERE layer = 'silver'
