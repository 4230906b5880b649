-- uses: landed_rows
-- Every non-null value of a live row, as text.
unpivot (select columns(*)::varchar from landed_rows where _cdc_deleted is not true)
on columns(* exclude (table_name))
into name column_name value content
