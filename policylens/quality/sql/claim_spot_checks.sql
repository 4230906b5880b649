with shown as (select claim_id, claim_number, status, _cdc_inserted_at, _cdc_deleted from claims)
select * from (
    (select 'newest' as check_name, * from shown where claim_id > 4000 order by 2 desc limit 5)
    union all
    (
        select 'pattern', * from shown
        where starts_with(claim_number, 'CLM-') and contains(claim_number[5:], '-9')
        order by 2 desc limit 10
    )
    union all
    select 'lookup', * from shown where claim_number = 'CLM-DESK-00001'
)
