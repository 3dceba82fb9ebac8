SELECT name AS table_name, c.col.name AS column_name, CAST(c.pos AS INTEGER) AS ordinal, c.col.pii AS pii
FROM (SELECT name, unnest(list_transform(columns, lambda x, i: {'col': x, 'pos': i})) AS c
      FROM column_inventory)
