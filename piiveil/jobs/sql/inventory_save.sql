SELECT name, columns FROM column_inventory
