-- uses: landed_rows, standing_changes
select * from landed_rows anti join standing_changes using (table_name, row_key)
union all by name
select standing_changes.* replace (
    if(landed.row_key is null, standing_changes._cdc_inserted_at, landed._cdc_inserted_at)
        as _cdc_inserted_at
)
from standing_changes left join landed_rows as landed using (table_name, row_key)
