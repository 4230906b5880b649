-- uses: row_changes
select
    *,
    min(received_at) over same_row as _cdc_inserted_at,
    received_at as _cdc_updated_at,
    op = 'D' as _cdc_deleted
from row_changes
window same_row as (partition by table_name, row_key)
qualify row_number() over (same_row order by seq desc) = 1
