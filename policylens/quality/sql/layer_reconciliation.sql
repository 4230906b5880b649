-- uses: live_policies, live_customers
with claim_fates as (
    select *, case
        when _cdc_deleted then 'deleted'
        when not exists (from live_policies where policy_id = claims.policy_id) then 'no_policy'
        when not exists (from live_customers where customer_id = claims.customer_id)
            then 'no_customer'
        else 'reported'
    end as fate
    from claims
)
select
    table_name, fate, count(*) as row_count,
    count(*) - count(flag) as null_flag_rows, coalesce(sum(amount), 0) as total_amount
from (
    select 'claims', fate, _cdc_deleted, approved_amount from claim_fates
    union all
    select
        'claim_payments',
        if(payment._cdc_deleted, 'deleted', coalesce(nullif(fate, 'deleted'), 'no_claim')),
        payment._cdc_deleted, amount
    from claim_payments as payment left join claim_fates using (claim_id)
) as judged(table_name, fate, flag, amount)
group by all
