-- uses: category_cells
SELECT column_name, column_value,
       printf('%s_%03d', upper(column_name[1:8]), row_number() OVER (PARTITION BY column_name ORDER BY column_value))
           AS lookup_code
FROM (SELECT DISTINCT column_name, column_value FROM category_cells)
