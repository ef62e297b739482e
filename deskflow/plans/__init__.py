"""Jobs that wire operators to input tables: the warehouse model, the query
functions of (spark, input folder), the full warehouse run and exports."""
