SELECT table_name, row_count FROM published_counts WHERE layer = 'gold'
