SELECT line FROM lines WHERE line NOT IN (SELECT line FROM line_rows)
