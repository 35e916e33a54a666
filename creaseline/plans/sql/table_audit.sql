SELECT layer, table_name, if(row_count = 0, 'empty', 'ok') AS status, row_count, column_count
FROM published_counts JOIN published_widths USING (table_name)
