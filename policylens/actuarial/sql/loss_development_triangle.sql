-- uses: live_payments, live_claims, live_policies
select
    product_type,
    date_trunc('quarter', incident_date)::date as incident_quarter,
    greatest(
        date_diff('month', date_trunc('quarter', incident_date), payment_date) // 3, 0
    )::int as development_quarter,
    count(distinct claim_id) as claims_paid,
    sum(amount) as paid_amount,
    sum(paid_amount) over (partition by product_type, incident_quarter order by development_quarter)
        as cumulative_paid
from live_payments join live_claims using (claim_id) join live_policies using (policy_id)
where payment_date is not null and amount is not null and incident_date is not null
group by 1, 2, 3
