-- uses: landed_rows
select
    date_trunc('month', coalesce(effective_date, reported_date))::date as month,
    coalesce(sum(premium_amount), 0) as written_premium,
    coalesce(sum(approved_amount), 0) as incurred_losses
from landed_rows
where table_name in ('policies', 'claims') and not _cdc_deleted
group by month, if(coalesce(effective_date, reported_date) is null, table_name, '')
